"""Text predicates used by the offline rule backends and style checks.

Every helper builds a JVM-side regular expression; nothing runs in Python.
The patterns avoid look-around so they read the same in other SQL engines.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as most text tools split on it: ASCII white space plus the
# Unicode space separators and line/paragraph separators.
WHITESPACE_CLASS = (r"\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
WORD_PATTERN = f"[^{WHITESPACE_CLASS}]+"

# Emoji and pictographs: U+1F000-U+1FAFF and U+2600-U+27BF.
EMOJI_PATTERN = r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}]"

# An apostrophe (' or U+2019) between two letters, except a possessive 's
# followed by a non-letter or the end of the text.
CONTRACTION_PATTERN = "\\p{L}['\u2019]([^s\\P{L}]|s\\p{L})"

# A numbered step: a line starting with optional blanks, digits, '.' or ')'
# and a blank.  Lines end at LF only.
STEP_PATTERN = r"(?m)^[ \t]*[0-9]+[.)][ \t]"

_ALNUM = r"\p{L}\p{Nd}"


def cue_pattern(phrase: str) -> str:
    """Whole-phrase pattern: ASCII case ignored, no letter or digit either side."""
    return f"(?i)(^|[^{_ALNUM}])" + re.escape(phrase).replace("\\ ", " ") + f"([^{_ALNUM}]|$)"


def has_cue(text: Column, phrase: str, lowered: Column | None = None) -> Column:
    """True when ``phrase`` occurs in ``text`` as a whole phrase (null text: false).

    A plain substring test on the lower-cased text runs first; the boundary
    regular expression only runs on texts that contain the phrase at all.
    ``lowered`` may pass an already lower-cased copy of ``text``.
    """
    low = lowered if lowered is not None else F.lower(text)
    return F.coalesce(F.contains(low, F.lit(phrase.lower())) & text.rlike(cue_pattern(phrase)),
                      F.lit(False))


def cues_found(text: Column, phrases: list[str], lowered: Column | None = None) -> Column:
    """Number of distinct phrases found (each counts once however often it occurs)."""
    low = lowered if lowered is not None else F.lower(text)
    total = F.lit(0)
    for p in phrases:
        total = total + has_cue(text, p, low).cast("int")
    return total


def cue_weight(text: Column, weighted: dict[str, int], lowered: Column | None = None) -> Column:
    """Sum of the weights of the phrases found, each counted once."""
    low = lowered if lowered is not None else F.lower(text)
    total = F.lit(0)
    for p, w in weighted.items():
        total = total + F.when(has_cue(text, p, low), F.lit(w)).otherwise(F.lit(0))
    return total


def word_count(text: Column) -> Column:
    """Maximal runs of non-white-space characters (null text gives null)."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("int")


def has_contraction(text: Column) -> Column:
    return text.rlike(CONTRACTION_PATTERN)


def has_emoji(text: Column) -> Column:
    return text.rlike(EMOJI_PATTERN)


def numbered_steps(text: Column) -> Column:
    """Lines that start a numbered step (``1.``, ``2)``), LF-separated; null gives 0."""
    return F.coalesce(F.regexp_count(text, F.lit("(?d)" + STEP_PATTERN)), F.lit(0)).cast("int")

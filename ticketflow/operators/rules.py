"""Offline rule backends: sentiment, priority, escalation window and rubric.

Hosted models give the real answers in production; these rules keep the
same output shape, run entirely as Spark expressions, and follow the written
guidance the models are given.  They make no claim to a model's accuracy.
Cue lists are parameters with the defaults below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.text import (cue_weight, cues_found, has_contraction, has_cue,
                                       has_emoji, numbered_steps, word_count)

# Sentiment cue phrases and their weights.
NEGATIVE_CUES = {"outrageous": 2, "unacceptable": 2, "immediately": 2, "switching providers": 2,
                 "hoped for better": 1, "a bit puzzled": 1, "not quite right": 1}
POSITIVE_CUES = {"excellent": 2, "love": 2, "transformed": 2, "amazing": 2, "perfect": 2,
                 "generally pleased": 1, "works well": 1, "small question": 1, "minor": 1}
STRONG_NEGATIVE_CUES = [c for c, w in NEGATIVE_CUES.items() if w == 2]

# Label order used to settle ties between equal scores.
SENTIMENT_TIE_ORDER = ["NEUTRAL", "MIXED", "NEGATIVE", "POSITIVE"]

# Priority rules, first match wins: (rule, cues, sentiment condition, priority).
BUSINESS_RISK_CUES = ["security incident", "data breach", "revenue", "financial loss",
                      "canceling our contract", "switching providers"]
OUTAGE_CUES = ["outage", "completely down"]
PRODUCTION_CUES = ["production"]
LOW_IMPACT_CUES = ["question", "optimization", "enhancement", "development environment",
                   "test environment"]

PRIORITY_REASONS = {
    1: "Business risk: security, financial or contract impact.",
    2: "Positive sentiment; no urgent impact reported.",
    3: "Service outage reported.",
    4: "Negative sentiment with production impact or strong urgency.",
    5: "Negative or mixed sentiment without production outage.",
    6: "Production system affected.",
    7: "Question, enhancement or non-production environment.",
    8: "No strong urgency or impact indicators.",
}

# Promised response window per priority (text, not a computed deadline).
ESCALATION_WINDOWS = {"HIGH": "2-4 hours", "MEDIUM": "1-2 business days",
                      "NORMAL": "2-3 business days"}

# Rubric defaults: vendor words dropped from product names, technical terms.
DEFAULT_VENDORS = ["Strata", "Corvel", "Nimbra"]
DEFAULT_TECH_TERMS = ["console", "access policy", "log", "configuration", "patch", "version",
                      "cache", "timeout", "access key", "metrics", "credentials", "endpoint"]


# ----------------------------------------------------------------------- sentiment
def with_cue_sentiment(df: DataFrame, text: str = "description", prefix: str = "",
                       negative: dict[str, int] = NEGATIVE_CUES,
                       positive: dict[str, int] = POSITIVE_CUES) -> DataFrame:
    """Add ``sentiment`` and the four ``score_*`` columns (names prefixed) from cue weights.

    With cue weights ``neg`` and ``pos`` and ``m = least(neg, pos)`` the raw
    scores are mixed ``2m``, negative ``neg - m``, neutral 1 and positive
    ``pos - m``, each divided by ``neg + pos + 1`` so they sum to one; the
    label is the largest, ties in the order NEUTRAL, MIXED, NEGATIVE,
    POSITIVE.  The two weights are computed once as columns.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    out = (df.withColumn("_low", F.lower(body))
           .withColumn("_neg", cue_weight(body, negative, F.col("_low")))
           .withColumn("_pos", cue_weight(body, positive, F.col("_low"))))
    neg, pos = F.col("_neg"), F.col("_pos")
    m = F.least(neg, pos)
    total = (neg + pos + 1).cast("double")
    raw = {"MIXED": 2 * m, "NEGATIVE": neg - m, "NEUTRAL": F.lit(1), "POSITIVE": pos - m}
    best = F.greatest(*raw.values())
    label = F.when(F.lit(False), F.lit(None))
    for name in SENTIMENT_TIE_ORDER:
        label = label.when(raw[name] == best, F.lit(name))
    return (out.withColumn(prefix + "sentiment", label)
            .withColumn(prefix + "score_mixed", raw["MIXED"] / total)
            .withColumn(prefix + "score_negative", raw["NEGATIVE"] / total)
            .withColumn(prefix + "score_neutral", raw["NEUTRAL"] / total)
            .withColumn(prefix + "score_positive", raw["POSITIVE"] / total)
            .drop("_low", "_neg", "_pos"))


# ----------------------------------------------------------------------- priority
def ticket_text(subject: Column, description: Column) -> Column:
    """Subject and description joined by a line break (a cue never spans both)."""
    return F.concat_ws("\n", F.coalesce(subject, F.lit("")), F.coalesce(description, F.lit("")))


def priority_rule(subject: Column, description: Column, sentiment: Column) -> Column:
    """Number (1-8) of the first priority rule that matches."""
    text = ticket_text(subject, description)

    def any_cue(cues):
        return F.greatest(*[has_cue(text, c) for c in cues]) if len(cues) > 1 else has_cue(text, cues[0])

    is_neg = F.coalesce(sentiment == F.lit("NEGATIVE"), F.lit(False))
    is_pos = F.coalesce(sentiment == F.lit("POSITIVE"), F.lit(False))
    is_mixed = F.coalesce(sentiment == F.lit("MIXED"), F.lit(False))
    production = any_cue(PRODUCTION_CUES)
    return (F.when(any_cue(BUSINESS_RISK_CUES), 1)
            .when(is_pos, 2)
            .when(any_cue(OUTAGE_CUES), 3)
            .when(is_neg & (production | any_cue(STRONG_NEGATIVE_CUES)), 4)
            .when(is_neg | is_mixed, 5)
            .when(production, 6)
            .when(any_cue(LOW_IMPACT_CUES), 7)
            .otherwise(8)).cast("int")


RULE_PRIORITIES = {1: "HIGH", 2: "NORMAL", 3: "HIGH", 4: "HIGH", 5: "MEDIUM", 6: "MEDIUM",
                   7: "NORMAL", 8: "MEDIUM"}


def rule_priority(rule: Column) -> Column:
    return F.element_at(F.create_map(*[x for k, v in RULE_PRIORITIES.items()
                                       for x in (F.lit(k), F.lit(v))]), rule)


def rule_reason(rule: Column) -> Column:
    return F.element_at(F.create_map(*[x for k, v in PRIORITY_REASONS.items()
                                       for x in (F.lit(k), F.lit(v))]), rule)


def classify_priority(df: DataFrame, subject: str = "subject", description: str = "description",
                      sentiment: str = "sentiment") -> DataFrame:
    """Add ``rule``, ``rule_priority`` and ``rule_reasoning`` from the priority rules."""
    return (df.withColumn("rule", priority_rule(F.col(subject), F.col(description), F.col(sentiment)))
              .withColumn("rule_priority", rule_priority(F.col("rule")))
              .withColumn("rule_reasoning", rule_reason(F.col("rule"))))


def escalation_window(priority: Column) -> Column:
    """Promised window for exactly HIGH / MEDIUM / NORMAL; anything else null."""
    return F.try_element_at(F.create_map(*[x for k, v in ESCALATION_WINDOWS.items()
                                           for x in (F.lit(k), F.lit(v))]), priority)


# ----------------------------------------------------------------------- rubric
def short_product(product: Column, vendors: list[str] = DEFAULT_VENDORS) -> Column:
    """Product name without one leading vendor word and the following space."""
    out = product
    cond = None
    for v in vendors:
        c = product.startswith(v + " ")
        cond = c if cond is None else (cond | c)
    if cond is None:
        return product
    return F.when(cond, F.regexp_replace(product, r"^\S+ ", "")).otherwise(out)


def relevance(reply: Column, product: Column, issue_type: Column,
              vendors: list[str] = DEFAULT_VENDORS) -> Column:
    """The reply names the product (vendor word dropped) and the issue type, ignoring case."""
    low = F.lower(reply)
    ok = (F.contains(low, F.lower(short_product(product, vendors)))
          & F.contains(low, F.lower(issue_type)))
    return F.coalesce(ok, F.lit(False))


def on_topic(reply: Column, *texts: Column, letters: int = 5) -> Column:
    """The reply takes up a word of the ticket's texts with at least ``letters`` letters, ignoring case."""
    def words(text: Column) -> Column:
        return F.filter(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"), lambda w: F.length(w) >= letters)
    return F.coalesce(F.arrays_overlap(words(reply), words(F.concat_ws(" ", *texts))), F.lit(False))


def technical_terms_found(reply: Column, terms: list[str] = DEFAULT_TECH_TERMS) -> Column:
    return F.coalesce(cues_found(reply, terms), F.lit(0)).cast("int")


def professional_tone(reply: Column) -> Column:
    """No '!', emoji or contraction (possessive 's allowed); null fails."""
    bad = F.contains(reply, F.lit("!")) | has_emoji(reply) | has_contraction(reply)
    return F.coalesce(~bad, F.lit(False))


def actionable_guidance(reply: Column) -> Column:
    steps = numbered_steps(reply)
    return F.coalesce(steps.between(2, 3), F.lit(False))


def rubric_verdicts(df: DataFrame, reply: str = "response_text", product: str = "product",
                    issue_type: str = "issue_type", vendors: list[str] = DEFAULT_VENDORS,
                    terms: list[str] = DEFAULT_TECH_TERMS) -> DataFrame:
    """Add the four rubric verdicts and their AND; a null reply fails all four."""
    r = F.col(reply)
    return (df.withColumn("contextual_relevance", relevance(r, F.col(product), F.col(issue_type), vendors))
              .withColumn("technical_accuracy", technical_terms_found(r, terms) > 0)
              .withColumn("professional_tone", professional_tone(r))
              .withColumn("actionable_guidance", actionable_guidance(r))
              .withColumn("response_appropriateness",
                          F.col("contextual_relevance") & F.col("technical_accuracy")
                          & F.col("professional_tone") & F.col("actionable_guidance")))


# ----------------------------------------------------------------------- reply style
def reply_style(df: DataFrame, reply: str = "response_text", max_words: int = 150) -> DataFrame:
    """Add ``words``, ``contraction``, ``emoji`` and ``style_ok`` for stored replies."""
    r = F.col(reply)
    return (df.withColumn("words", word_count(r))
              .withColumn("contraction", has_contraction(r))
              .withColumn("emoji", has_emoji(r))
              .withColumn("style_ok", F.coalesce(
                  (F.col("words") < max_words) & ~F.col("contraction") & ~F.col("emoji"),
                  F.lit(False))))


# ----------------------------------------------------------------------- reply writer
def rule_reply(ticket_id: Column, first_name: Column, product: Column, issue_type: Column,
               sentiment: Column, priority: Column) -> Column:
    """A complete reply from the rule backend.

    Greeting by name, an acknowledgement whose tone follows the sentiment,
    three numbered steps, a request for details, the escalation window of the
    priority, and a closing that carries the ticket reference.
    """
    name = F.coalesce(first_name, F.lit("there"))
    prod = F.coalesce(product, F.lit("our service"))
    issue = F.lower(F.coalesce(issue_type, F.lit("issue")))
    ack = (F.when(sentiment == "NEGATIVE",
                  F.format_string("We sincerely apologise for the trouble with %s and understand how "
                                  "serious the %s is for your team.", prod, issue))
           .when(sentiment == "MIXED",
                 F.format_string("Thank you for your feedback on %s; we are sorry about the %s and "
                                 "want to resolve it quickly.", prod, issue))
           .when(sentiment == "POSITIVE",
                 F.format_string("Thank you for the kind words about %s; we are glad to help with "
                                 "the %s.", prod, issue))
           .otherwise(F.format_string("Thank you for reporting the %s with %s.", issue, prod)))
    window = F.coalesce(escalation_window(priority), F.lit("1-2 business days"))
    return F.concat(
        F.lit("Dear "), name, F.lit(",\n\n"), ack,
        F.lit("\n\nPlease try the following steps:\n"
              "1. Check the "), prod, F.lit(" console and confirm the affected resource is active.\n"
              "2. Review the request log and the configuration for recent changes.\n"
              "3. Apply the latest patch version and clear the client cache.\n\n"
              "If the problem persists, please send us the request IDs and timestamps involved.\n"
              "You can expect an update within "), window,
        F.lit(".\n\nKind regards,\nSupport Team\nReference: "), F.coalesce(ticket_id, F.lit("")))

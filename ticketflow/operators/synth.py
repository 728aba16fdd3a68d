"""Synthetic tickets at scale from ``spark.range(n)``.

Every random choice is a draw from the MD5 of ``(seed, row_id, draw name)``,
so a row's content depends only on the seed and its id: the output is the
same for any partitioning, and other engines can reproduce the draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions.timefmt import iso_text
from ticketflow.operators.sequence import with_position

# Target sentiments for synthesis and their weights (they sum to 1).
TARGET_WEIGHTS = [("NEGATIVE", 0.22), ("SLIGHTLY NEGATIVE", 0.28), ("NEUTRAL", 0.30),
                  ("SLIGHTLY POSITIVE", 0.12), ("POSITIVE", 0.08)]

SPAN_START = "2025-01-01 00:00:00"
SPAN_DAYS = 730


def draw(seed: int, row_id: Column, name: str) -> Column:
    """A uniform 32-bit integer draw from ``md5(seed:row_id:name)``."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), row_id.cast("string"), F.lit(name)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def unit_draw(seed: int, row_id: Column, name: str) -> Column:
    """A uniform draw in [0, 1)."""
    return draw(seed, row_id, name) / F.lit(float(2 ** 32))


def weighted_label(seed: int, row_id: Column, weights=TARGET_WEIGHTS, name: str = "target") -> Column:
    u = unit_draw(seed, row_id, name)
    out = None
    acc = 0.0
    for label, w in weights[:-1]:
        acc += w
        out = (F.when(u < F.lit(acc), F.lit(label)) if out is None
               else out.when(u < F.lit(acc), F.lit(label)))
    return out.otherwise(F.lit(weights[-1][0]))


def weighted_targets(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``(row_id, target)`` for ``row_id`` in 0..n-1."""
    rows = spark.range(n).withColumnRenamed("id", "row_id")
    return rows.withColumn("target", weighted_label(seed, F.col("row_id")))


def indexed_catalogue(scenarios: DataFrame) -> tuple[DataFrame, int]:
    """Distinct (product, issue_type) pairs numbered 0..p-1 in sorted order, and p.

    Numbering uses distributed positions (range partitioning), not a
    single-partition window, and the numbered copy is checkpointed so every
    use sees the same numbers.
    """
    pairs = scenarios.select("product", "issue_type").distinct()
    numbered = with_position(pairs, ["product", "issue_type"], "_idx")
    return numbered, numbered.count()


def assign_scenarios(rows: DataFrame, scenarios: DataFrame, seed: int) -> DataFrame:
    """Give each row a (product, issue_type) drawn uniformly over distinct catalogue pairs."""
    catalogue, p = indexed_catalogue(scenarios)
    if p == 0:
        raise ValueError("the scenario catalogue is empty")
    keyed = rows.withColumn("_idx", F.pmod(draw(seed, F.col("row_id"), "scenario"), F.lit(p)))
    return keyed.join(catalogue, "_idx").drop("_idx")


# Name and company banks for invented customers (made up for synthesis).
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Elin", "Femi", "Greta", "Hugo", "Ines", "Jonas",
               "Kira", "Luca", "Mira", "Nils", "Olga", "Pavel", "Rosa", "Sami", "Tara", "Viktor"]
LAST_NAMES = ["Abel", "Brandt", "Costa", "Dalby", "Eriksen", "Fischer", "Garcia", "Holm", "Iversen",
              "Jansen", "Kovac", "Lund", "Moreau", "Novak", "Olsen", "Petrov", "Quist", "Rossi",
              "Sato", "Tamm"]
COMPANIES = ["Northwind Logistics", "Bluefield Retail", "Kestrel Health", "Orbit Media",
             "Granite Insurance", "Lumen Energy", "Pinecrest Foods", "Solace Travel",
             "Tidewater Bank", "Verdant Farms", "Quarry Labs", "Harbor Freight Lines"]

# Opening sentences by target sentiment; {p} is the product, {i} the issue type.
OPENINGS = {
    "NEGATIVE": "The {i} in {p} is unacceptable and we need it fixed immediately.",
    "SLIGHTLY NEGATIVE": "We hoped for better from {p}, and the {i} is not quite right.",
    "NEUTRAL": "We would like to report a {i} in {p} and ask for your guidance.",
    "SLIGHTLY POSITIVE": "{p} works well for us in general, apart from a minor {i}.",
    "POSITIVE": "We love {p} and the team is generally pleased, with one small question about a {i}.",
}

# Body sentences of eleven to thirteen words; eight are drawn per ticket, so a
# description always has between 100 and 200 words.
BODY_SENTENCES = [
    "The problem started after the last maintenance window on our side yesterday.",
    "We followed the setup guide step by step and checked every setting.",
    "Only some clients are affected, mostly the ones behind the new proxy.",
    "Retrying the request sometimes works, but only after several slow attempts.",
    "The dashboard shows normal health while our requests keep failing for users.",
    "Our engineers collected request logs and traces that we can share today.",
    "The same configuration works without trouble in our separate staging account.",
    "No change was made to our deployment during the last two weeks.",
    "Several colleagues in the support team confirmed the behaviour this morning.",
    "We restarted the affected services twice, but nothing changed for us.",
    "The documentation did not explain this case, so we are asking here.",
    "This affects our daily reporting, which our managers review every morning.",
    "We see the same error from the command line and the console.",
    "Our region is in northern Europe and the account is two years old.",
    "We rotated the credentials last week as part of our normal routine.",
    "Please tell us which extra details would help your team investigate quickly.",
]
CLOSING = "Thank you for looking into this for us."


def _pick(seed: int, row_id: Column, name: str, options: list[str]) -> Column:
    idx = F.pmod(draw(seed, row_id, name), F.lit(len(options))) + 1
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx.cast("int"))


def rule_ticket_content(df: DataFrame, seed: int) -> DataFrame:
    """Subject, description (100-200 words), invented contact, from target, product and issue."""
    rid = F.col("row_id")
    opening = F.lit(None).cast("string")
    for target, text in OPENINGS.items():
        filled = F.replace(F.replace(F.lit(text), F.lit("{p}"), F.col("product")),
                           F.lit("{i}"), F.lower(F.col("issue_type")))
        opening = F.when(F.col("target") == target, filled).otherwise(opening)
    body = [_pick(seed, rid, f"body{k}", BODY_SENTENCES) for k in range(8)]
    description = F.concat_ws(" ", opening, *body, F.lit(CLOSING))
    first = _pick(seed, rid, "first_name", FIRST_NAMES)
    last = _pick(seed, rid, "last_name", LAST_NAMES)
    company = _pick(seed, rid, "company", COMPANIES)
    domain = F.concat(F.lower(F.regexp_replace(company, "[^A-Za-z]+", "")), F.lit(".example"))
    subject = F.concat(F.col("product"), F.lit(": "), F.col("issue_type"))
    return (df.withColumn("subject", subject)
              .withColumn("description", description)
              .withColumn("first_name", first).withColumn("last_name", last)
              .withColumn("full_name", F.concat_ws(" ", first, last))
              .withColumn("email", F.concat(F.lower(first), F.lit("."), F.lower(last), F.lit("@"), domain))
              .withColumn("company", company))


def answer_tickets(answers: DataFrame, seed: int, call: str = "call_id") -> DataFrame:
    """Adds ``eventName``, ``submitted_at`` and ``ticket_id`` to tickets that a model wrote.

    ``answers`` tells when each was written (``called_at``) and by which
    call; the id follows from both, so the same answer always gives the same
    ticket.
    """
    number = (1000 + draw(seed, F.col(call), "number") % 9000).cast("string")
    return answers.withColumns({
        "eventName": F.lit("TicketSubmitted"), "submitted_at": iso_text(F.col("called_at")),
        "ticket_id": F.concat(F.lit("TKT-"), F.date_format("called_at", "yyyyMMdd"), F.lit("-"), number)})


def submission_times(df: DataFrame, seed: int, start: str = SPAN_START, days: int = SPAN_DAYS) -> DataFrame:
    """A drawn submission time in the span, with its ISO text and a ticket id of that UTC date."""
    micros = F.pmod(draw(seed, F.col("row_id"), "submitted_at") * F.lit(1_000_003),
                    F.lit(days * 86_400 * 1_000_000))
    ts = (F.unix_micros(F.lit(start).cast("timestamp")) + micros)
    ntz = F.timestamp_micros(ts).cast("timestamp_ntz")
    suffix = F.lit(1000) + F.pmod(draw(seed, F.col("row_id"), "ticket_suffix"), F.lit(9000))
    return (df.withColumn("_ts", ntz)
              .withColumn("submitted_at", iso_text(F.col("_ts")))
              .withColumn("ticket_id", F.format_string("TKT-%s-%d", F.date_format("_ts", "yyyyMMdd"), suffix))
              .drop("_ts"))

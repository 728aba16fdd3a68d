"""Reply-quality monitoring beyond the rubric reports.

``judge_rule_agreement`` compares imported judge verdicts with the offline
rubric rules on the same ticket, to see where the rules and the judge
disagree.  ``reply_length_by_priority`` watches the 150-word style rule per
priority.  ``alert_outbox_duplicates`` finds alerts that a restart wrote again.  ``*_SQL`` constants state the exact results (DuckDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions.numbers import pct
from ticketflow.functions.text import word_count
from ticketflow.operators.rules import rubric_verdicts
from ticketflow.operators.warehouse import latest_per_ticket
from ticketflow.schemas import CRITERIA
from ticketflow.sources.tables import ALERT_OUTBOX, TICKET_WAREHOUSE, VERDICTS, read_table


def judge_rule_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per criterion: verdicts compared, agreements with the rubric rules, and the agreement rate.

    Each verdict with a ticket id is paired with the rule verdicts on that
    ticket's latest warehouse version (one row per ticket, shuffled on the
    ticket id); verdicts without a match or with a null value are skipped.
    """
    latest = latest_per_ticket(read_table(spark, tables_dir, TICKET_WAREHOUSE), with_versions=False)
    rules = rubric_verdicts(latest.select("ticket_id", "product", "issue_type", "response_text")).select(
        "ticket_id", *[F.col(c).alias(f"rule_{c}") for c in CRITERIA])
    judged = read_table(spark, tables_dir, VERDICTS).filter(F.col("ticket_id").isNotNull()) \
        .select("ticket_id", *CRITERIA)
    pairs = judged.join(rules, "ticket_id")
    aggs = []
    for c in CRITERIA:
        aggs += [F.count(F.col(c)).alias(f"{c}__n"),
                 F.count_if(F.col(c) == F.col(f"rule_{c}")).alias(f"{c}__a")]
    wide = pairs.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("criterion"), F.col(f"{c}__n").alias("compared"),
                                        F.col(f"{c}__a").alias("agree")) for c in CRITERIA]))
    return (wide.select(rows.alias("r")).select("r.*")
            .withColumn("agree_pct", pct(F.col("agree"), F.col("compared"))))


def reply_length_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per priority of the latest ticket versions: replies, average and longest word count, and over 150 words."""
    latest = latest_per_ticket(read_table(spark, tables_dir, TICKET_WAREHOUSE), with_versions=False)
    words = latest.select("priority", word_count(F.col("response_text")).alias("words"))
    return (words.groupBy("priority")
            .agg(F.count("words").alias("replies"), F.avg("words").alias("avg_words"),
                 F.max("words").alias("max_words"), F.count_if(F.col("words") >= 150).alias("over_limit")))


def _latest_sql() -> str:
    from ticketflow.plans.warehouse_reports import LATEST_CTE
    return LATEST_CTE


def _rubric_sql() -> str:
    from ticketflow.plans import warehouse_reports as w
    return w.RUBRIC_VERDICTS_SQL.replace("FROM ticket_warehouse)", "FROM latest)")


JUDGE_RULE_AGREEMENT_SQL = _latest_sql() + ", rules AS (" + _rubric_sql().replace(
    "WITH v AS (", "SELECT * FROM (WITH v AS (", 1) + ")), pairs AS (SELECT " + ", ".join(
    [f"j.{c} AS j_{c}, r.{c} AS r_{c}" for c in CRITERIA]) + """
  FROM verdicts j JOIN rules r ON j.ticket_id = r.ticket_id)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS criterion, count(j_{c}) AS compared, count(*) FILTER (WHERE j_{c} = r_{c}) AS agree, "
    f"round_even(100.0 * count(*) FILTER (WHERE j_{c} = r_{c}) / nullif(count(j_{c}), 0) * 100, 0) / 100 AS agree_pct "
    f"FROM pairs" for c in CRITERIA)

REPLY_LENGTH_BY_PRIORITY_SQL = _latest_sql() + """
, w AS (SELECT priority, CAST(len(regexp_extract_all(response_text, '[^\\t\\n\\x{0B}\\f\\r \\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+')) AS INTEGER) AS words FROM latest)
SELECT priority, count(words) AS replies, avg(words) AS avg_words, max(words) AS max_words,
       count(*) FILTER (WHERE words >= 150) AS over_limit
FROM w GROUP BY priority
"""


ALERT_OUTBOX_DUPLICATES_SQL = """
SELECT kind, key, count(*) AS entries, count(DISTINCT message) + max((message IS NULL)::INT) AS messages,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at
FROM alert_outbox GROUP BY kind, key HAVING count(*) > 1
"""


def alert_outbox_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts, as pairs of kind and key, that the outbox holds more than once.

    ``messages`` counts different texts, null as one: 1 means plain copies.
    Rows are first reduced to one per text, so a pair with very many entries
    stays small in the shuffle.
    """
    by_text = (read_table(spark, tables_dir, ALERT_OUTBOX).groupBy("kind", "key", "message")
               .agg(F.count(F.lit(1)).alias("n"), F.min("written_at").alias("first"), F.max("written_at").alias("last")))
    return (by_text.groupBy("kind", "key")
            .agg(F.sum("n").alias("entries"), F.count(F.lit(1)).alias("messages"),
                 F.min("first").alias("first_written_at"), F.max("last").alias("last_written_at"))
            .where("entries > 1"))

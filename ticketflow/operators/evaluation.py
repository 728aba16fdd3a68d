"""Reply-quality evaluation: verdict aggregation and pass-rate reports.

Verdicts are four booleans per judged reply.  A missing (null) verdict is
left out: it neither fails the overall AND nor counts in a rate.  All
reports are single global or grouped aggregates (partial, map-side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.numbers import mean_pct
from ticketflow.schemas import ALL_CRITERIA, CRITERIA


def appropriateness(criteria: list[str] = CRITERIA) -> Column:
    """AND of the criteria, skipping nulls: false if any is false, else true."""
    out = F.lit(True)
    for c in criteria:
        out = out & F.coalesce(F.col(c), F.lit(True))
    return out


def with_appropriateness(df: DataFrame) -> DataFrame:
    return df.withColumn("response_appropriateness", appropriateness())


def criterion_counts(verdicts: DataFrame, group: list[str] | None = None) -> DataFrame:
    """``(criterion, true_count, false_count)``, five rows per group, zeros kept."""
    group = group or []
    df = with_appropriateness(verdicts)
    aggs = []
    for c in ALL_CRITERIA:
        aggs += [F.count_if(F.col(c)).alias(f"{c}__t"), F.count_if(~F.col(c)).alias(f"{c}__f")]
    wide = df.groupBy(*group).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("criterion"), F.col(f"{c}__t").alias("true_count"),
                 F.col(f"{c}__f").alias("false_count")) for c in ALL_CRITERIA]))
    return wide.select(*group, rows.alias("r")).select(*group, "r.*")


def criterion_counts_long(verdicts: DataFrame) -> DataFrame:
    """``(criterion, value, count)``: ten rows, a true and a false row per criterion."""
    wide = criterion_counts(verdicts)
    pairs = F.explode(F.array(
        F.struct(F.lit(True).alias("value"), F.col("true_count").alias("count")),
        F.struct(F.lit(False).alias("value"), F.col("false_count").alias("count"))))
    return wide.select("criterion", pairs.alias("p")).select("criterion", "p.value", "p.count")


def pass_rates(verdicts: DataFrame, group: list[str] | None = None,
               with_judged: bool = False) -> DataFrame:
    """Percentage true per criterion over non-null values, to two decimals.

    Rounded half to even on the binary double (``rint(mean * 10000) / 100``);
    null when a criterion has no non-null value in the group.
    """
    group = group or []
    df = with_appropriateness(verdicts)
    aggs = []
    for c in ALL_CRITERIA:
        aggs += [F.avg(F.col(c).cast("int")).alias(f"{c}__m"), F.count(F.col(c)).alias(f"{c}__n")]
    wide = df.groupBy(*group).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("criterion"), F.col(f"{c}__n").alias("judged"),
                 mean_pct(F.col(f"{c}__m")).alias("percentage_true")) for c in ALL_CRITERIA]))
    out = wide.select(*group, rows.alias("r")).select(*group, "r.*")
    if not with_judged:
        out = out.drop("judged")
    return out


def write_evaluations(verdicts: DataFrame, path: str) -> None:
    """Save verdicts as Parquet; a rerun replaces the previous run's output."""
    verdicts.write.mode("overwrite").parquet(path)


def read_evaluations(spark, path: str) -> DataFrame:
    return spark.read.parquet(path)

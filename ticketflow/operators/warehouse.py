"""Warehouse-side operators: casting, quality gates and versioned views.

The warehouse table is append-only: loads never merge, so a ticket can hold
several versions and a replayed load can repeat rows.  Views such as the
latest version per ticket are computed with partial aggregates (``max`` of
an ordering struct), which combine map-side, so a ticket id holding a large
share of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.timefmt import iso_to_ntz
from ticketflow.schemas import (LEGACY_COLUMNS, REQUIRED_WAREHOUSE_COLUMNS, SCORE_COLUMNS,
                                TIMESTAMP_COLUMNS, WAREHOUSE_BYTE_WIDTHS, WAREHOUSE_COLUMNS,
                                WAREHOUSE_NAMES)


def cast_value(name: str, text: Column) -> Column:
    """Cast one archived text field to its warehouse type; bad values become null."""
    if name in TIMESTAMP_COLUMNS:
        return iso_to_ntz(text)
    if name in SCORE_COLUMNS:
        return text.try_cast("double")
    return text


def cast_to_warehouse(parsed: DataFrame) -> DataFrame:
    """Cast the warehouse columns present in ``parsed`` by name, keeping other columns.

    Absent warehouse columns are skipped, not added, so a partial frame passes
    through; values that do not convert become null instead of failing.
    """
    present = [n for n in WAREHOUSE_NAMES if n in parsed.columns]
    return parsed.withColumns({n: cast_value(n, F.col(n)) for n in present})


def to_warehouse_row(df: DataFrame) -> DataFrame:
    """Project to the 19 warehouse columns in table order (absent ones as typed nulls)."""
    return df.select(*[(F.col(n) if n in df.columns else F.lit(None)).cast(t).alias(n)
                       for n, t in WAREHOUSE_COLUMNS])


def null_column_names(columns: list[str] = WAREHOUSE_NAMES) -> Column:
    """Array of the names of the given columns that are null, in order."""
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
                    lambda x: x.isNotNull())


def all_present(columns: list[str] = WAREHOUSE_NAMES) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def null_counts(df: DataFrame, columns: list[str] = WAREHOUSE_NAMES) -> DataFrame:
    """Nulls per column, zeros included, in one scan: ``(column_name, nulls)``.

    Columns missing from ``df`` are skipped.  Empty strings and NaN are not null.
    """
    present = [c for c in columns if c in df.columns]
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
    return wide.unpivot([], present, "column_name", "nulls")


def null_count_report(df: DataFrame, columns: list[str] = WAREHOUSE_NAMES) -> dict:
    """Collect the single null-count row: ``{"total": n, "columns": {name: n}}``."""
    present = [c for c in columns if c in df.columns]
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present]).first()
    per = {c: int(row[c]) for c in present}
    return {"total": sum(per.values()), "columns": per}


class NullValuesError(ValueError):
    """A load batch holds nulls; nothing was written."""

    def __init__(self, report: dict):
        self.report = report
        bad = {c: n for c, n in report["columns"].items() if n}
        super().__init__(f"batch rejected: {report['total']} null values; per column: {bad}")


def assert_no_nulls(df: DataFrame, columns: list[str] = WAREHOUSE_NAMES) -> dict:
    """Raise ``NullValuesError`` with total and per-column counts when any cell is null."""
    report = null_count_report(df, columns)
    if report["total"]:
        raise NullValuesError(report)
    return report


def contract_violations() -> Column:
    """Array of ``'<column>:null'`` / ``'<column>:width'`` breaches, in table order.

    The DDL's NOT NULL columns and byte widths (UTF-8 bytes, not characters).
    """
    checks = []
    for name in WAREHOUSE_NAMES:
        if name in REQUIRED_WAREHOUSE_COLUMNS:
            checks.append(F.when(F.col(name).isNull(), F.lit(f"{name}:null")))
        if name in WAREHOUSE_BYTE_WIDTHS:
            checks.append(F.when(F.octet_length(F.col(name)) > WAREHOUSE_BYTE_WIDTHS[name],
                                 F.lit(f"{name}:width")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def latest_per_ticket(rows: DataFrame, key: str = "ticket_id", with_versions: bool = True) -> DataFrame:
    """The latest version of each ticket in an append-only warehouse table.

    Greatest ``processed_at`` (nulls lowest); ties go to the row whose 19
    values, compared in table order with nulls first, are greatest.  Exact
    duplicates collapse.  ``max`` over a struct is a partial aggregate.
    """
    order = F.struct(F.col("processed_at").alias("_p"), *[F.col(c) for c in WAREHOUSE_NAMES])
    aggs = [F.max(order).alias("_w")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    out = rows.groupBy(key).agg(*aggs)
    cols = [F.col("_w")[c].alias(c) for c in WAREHOUSE_NAMES]
    if with_versions:
        cols.append(F.col("versions"))
    return out.select(*cols)


def exact_duplicates(rows: DataFrame) -> DataFrame:
    """Groups of rows equal in all 19 columns, with their size (two or more)."""
    return (rows.groupBy(*WAREHOUSE_NAMES).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select("ticket_id", "processed_at", "copies"))


def legacy_projection(parsed: DataFrame, *keep: str) -> DataFrame:
    """The older 17-column layout from archived text fields, after the columns in ``keep``.

    ``customer_name`` falls back to ``customer_full_name``; only the scores
    are cast; timestamps stay as text.
    """
    exprs = []
    for name, dtype in LEGACY_COLUMNS:
        if name == "customer_name":
            exprs.append(F.coalesce(F.col("customer_name"), F.col("customer_full_name")).alias(name))
        elif name in SCORE_COLUMNS:
            exprs.append(F.col(name).try_cast("double").alias(name))
        else:
            exprs.append(F.col(name).cast(dtype).alias(name))
    return parsed.select(*keep, *exprs)


def drop_missing_keys(df: DataFrame) -> DataFrame:
    """Rows with both ``ticket_id`` and ``submitted_at``."""
    return df.filter(F.col("ticket_id").isNotNull() & F.col("submitted_at").isNotNull())

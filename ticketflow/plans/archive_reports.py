"""Reports over archive objects before they are loaded into the warehouse.

Every job reads ``archive_objects`` (one row per listed object version with
its JSON body), parses bodies strictly in either layout, and casts fields by
name to the warehouse types.  The ``*_SQL`` constants state the same results
in plain SQL (DuckDB dialect); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators.warehouse import cast_to_warehouse, contract_violations
from ticketflow.schemas import WAREHOUSE_BYTE_WIDTHS, WAREHOUSE_NAMES, ARCHIVE_TEXT_FIELDS
from ticketflow.sources.archive import archive_versions, parse_archive
from ticketflow.sources.tables import ARCHIVE_OBJECTS, read_table

def _text_field_sql(f: str) -> str:
    if f.startswith("sentiment_score_"):
        # A JSON number keeps its spelling in the body.
        return (f"    CASE WHEN parsed THEN CASE WHEN json_type(body, '$.{f}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
                f"THEN regexp_extract(body, '\"{f}\"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1) "
                f"ELSE json_extract_string(body, '$.{f}') END END AS {f}")
    return f"    CASE WHEN parsed THEN json_extract_string(body, '$.{f}') END AS {f}"


_TEXT_FIELDS_SQL = ",\n".join(_text_field_sql(f) for f in ARCHIVE_TEXT_FIELDS)

# Shared SQL prelude: distinct versions, strict parse, fields as text.
PARSED_ARCHIVE_CTE = r"""
WITH v AS (
  SELECT object_key, modified_at, any_value(body) AS body
  FROM archive_objects GROUP BY object_key, modified_at
), p AS (
  SELECT *, coalesce(json_valid(body)
            AND regexp_matches(body, '^[ \t\r\n]*\{.*\}[ \t\r\n]*$', 's')
            AND try(json_type(body)) = 'OBJECT', false) AS parsed
  FROM v
), parsed AS (
  SELECT object_key, modified_at, body, parsed,
""" + _TEXT_FIELDS_SQL + """
  FROM p
)
"""


def _cast_sql(name: str) -> str:
    if name in ("submitted_at", "processed_at"):
        return (f"CASE WHEN regexp_matches({name}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$') "
                f"THEN CAST(try_cast({name} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) "
                f"ELSE try_cast({name} AS TIMESTAMP) END AS {name}")
    if name.startswith("sentiment_score_"):
        return f"try_cast({name} AS DOUBLE) AS {name}"
    return name


CAST_ARCHIVE_CTE = PARSED_ARCHIVE_CTE + """
, casted AS (
  SELECT object_key, modified_at, body, customer_name,
""" + ",\n".join("    " + _cast_sql(n) for n in WAREHOUSE_NAMES) + """
  FROM parsed
)
"""

_W = ", ".join(WAREHOUSE_NAMES)
_ALL_PRESENT_SQL = " AND ".join(f"{n} IS NOT NULL" for n in WAREHOUSE_NAMES)


def parsed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct archive versions, parsed (for jobs that return every field)."""
    return parse_archive(archive_versions(read_table(spark, tables_dir, ARCHIVE_OBJECTS)),
                         keep=("object_key", "modified_at", "body"))


def parsed_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed object parsed, copies included.

    Listings of one version are equal in every column, so jobs that need
    only a few derived columns project first and remove copies last
    (``one_per_version``): their shuffle carries those columns, not bodies.
    """
    return parse_archive(read_table(spark, tables_dir, ARCHIVE_OBJECTS),
                         keep=("object_key", "modified_at", "body"))


def one_per_version(rows: DataFrame) -> DataFrame:
    """Collapse copies of an object version (equal rows, keys included)."""
    return rows.distinct()


def cast_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct archive versions with the 19 fields cast to warehouse types (plus ``body``)."""
    return cast_to_warehouse(parsed_versions(spark, tables_dir))


# ---------------------------------------------------------------- parse_archive_objects
PARSE_ARCHIVE_OBJECTS_SQL = PARSED_ARCHIVE_CTE + """
SELECT object_key, modified_at, parsed, """ + ", ".join(ARCHIVE_TEXT_FIELDS) + """ FROM parsed
"""


def parse_archive_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archive version's fields as raw JSON text, with a ``parsed`` flag."""
    return parsed_versions(spark, tables_dir).drop("body")


# ---------------------------------------------------------------- cast_to_warehouse_schema
CAST_TO_WAREHOUSE_SCHEMA_SQL = CAST_ARCHIVE_CTE + f"""
SELECT object_key, modified_at, customer_name, {_W} FROM casted
"""


def cast_to_warehouse_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive versions cast by name to the warehouse types, extra ``customer_name`` kept."""
    return cast_versions(spark, tables_dir).select(
        "object_key", "modified_at", "customer_name", *WAREHOUSE_NAMES)


# ---------------------------------------------------------------- table_contract_violations
def _violations_sql() -> str:
    parts = []
    for n in WAREHOUSE_NAMES:
        if n in ("ticket_id", "submitted_at"):
            parts.append(f"CASE WHEN {n} IS NULL THEN '{n}:null' END")
        if n in WAREHOUSE_BYTE_WIDTHS:
            parts.append(f"CASE WHEN octet_length(encode({n})) > {WAREHOUSE_BYTE_WIDTHS[n]} THEN '{n}:width' END")
    return "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)"


TABLE_CONTRACT_VIOLATIONS_SQL = CAST_ARCHIVE_CTE + f"""
, viol AS (SELECT object_key, modified_at, ticket_id, {_violations_sql()} AS violations FROM casted)
SELECT * FROM viol WHERE len(violations) > 0
"""


def table_contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast versions breaking the table contract, with the list of breaches."""
    cast = cast_to_warehouse(parsed_listing(spark, tables_dir))
    return one_per_version(
        cast.select("object_key", "modified_at", "ticket_id", contract_violations().alias("violations"))
        .filter(F.size("violations") > 0))


# ---------------------------------------------------------------- null_counts
NULL_COUNTS_SQL = CAST_ARCHIVE_CTE + """
SELECT column_name, nulls FROM (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{n}' AS column_name, count(*) FILTER (WHERE {n} IS NULL) AS nulls FROM casted"
    for n in WAREHOUSE_NAMES) + "\n)"


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per warehouse column over the cast archive batch, zeros included.

    Each version is reduced to its keys and 19 null flags before copies are
    removed, so the shuffle carries booleans, then one aggregate counts.
    """
    cast = cast_to_warehouse(parsed_listing(spark, tables_dir))
    flags = one_per_version(cast.select("object_key", "modified_at",
                                        *[F.col(c).isNull().alias(c) for c in WAREHOUSE_NAMES]))
    wide = flags.agg(*[F.count_if(F.col(c)).alias(c) for c in WAREHOUSE_NAMES])
    return wide.unpivot([], WAREHOUSE_NAMES, "column_name", "nulls")


# ---------------------------------------------------------------- archive_schema_drift
ARCHIVE_SCHEMA_DRIFT_SQL = PARSED_ARCHIVE_CTE + """
SELECT CASE WHEN parsed THEN list_sort(json_keys(body)) END AS field_names,
       count(*) AS versions,
       count(*) FILTER (WHERE contains(body, chr(10)) OR contains(body, chr(13))) AS multiline_versions
FROM parsed GROUP BY 1
"""


def archive_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sorted top-level field layouts occur in the archive, and how often."""
    p = read_table(spark, tables_dir, ARCHIVE_OBJECTS)
    parsed = parse_archive(p.select("object_key", "modified_at", "body"),
                           keep=("object_key", "modified_at", "body"))
    names = F.when(F.col("parsed"), F.array_sort(F.json_object_keys("body")))
    versions = one_per_version(parsed.select("object_key", "modified_at", names.alias("field_names"),
                                             F.col("body").rlike("[\r\n]").alias("_ml")))
    return (versions
            .groupBy("field_names")
            .agg(F.count(F.lit(1)).alias("versions"), F.count_if("_ml").alias("multiline_versions")))


# ---------------------------------------------------------------- input_file_summary
INPUT_FILE_SUMMARY_SQL = """
WITH k AS (SELECT DISTINCT object_key FROM archive_objects)
SELECT (SELECT count(*) FROM k) AS files,
       coalesce((SELECT list(object_key ORDER BY object_key) FROM
                 (SELECT object_key FROM k ORDER BY object_key LIMIT 10)), []) AS first_keys
"""


def input_file_summary(spark: SparkSession, tables_dir: str, first: int = 10) -> DataFrame:
    """Number of distinct archive objects and the ``first`` smallest keys."""
    keys = read_table(spark, tables_dir, ARCHIVE_OBJECTS).select("object_key").distinct()
    # Two one-row inputs folded by one aggregate (no join): the key count,
    # and the first keys from a distributed top-k (per-partition, then merged).
    head = keys.orderBy("object_key").limit(first).select(
        F.lit(None).cast("long").alias("n"), "object_key")
    count = keys.agg(F.count(F.lit(1)).alias("n")).select("n", F.lit(None).cast("string").alias("object_key"))
    return (head.unionByName(count)
            .agg(F.coalesce(F.max("n"), F.lit(0)).alias("files"),
                 F.sort_array(F.collect_list("object_key")).alias("first_keys")))

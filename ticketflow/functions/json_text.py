"""Strict JSON decoding as column expressions.

A payload *decodes* when it is valid UTF-8 and exactly one JSON object with
double-quoted names and strings.  Spark's JSON reader is lenient by default
(single quotes, NaN), and it reads the first value of a text and ignores what
follows, so the helpers here pin the strict options and add a shape check.

Two flavours are offered, both as DataFrame steps that parse once per row:

* ``parse_object_into`` reads against a declared struct schema of strings,
  the fast path for events and archive bodies.  A JSON value of an
  unexpected kind (say an object where text is declared) makes Spark flag
  the whole record as corrupt; such records are re-read with every field as
  text, so a well-formed object never fails because of one odd value.
* ``parse_variant_into`` keeps the JSON types (for model answers whose
  fields must be real booleans or numbers).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
}

# JSON white space around one object: space, tab, LF, CR.
_OBJECT_SHAPE = r"(?s)\A[ \t\r\n]*\{.*\}[ \t\r\n]*\z"


def utf8_text(value: Column) -> Column:
    """Binary payload as text, or null when it is not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def object_shaped(text: Column) -> Column:
    """True when the text is one brace-delimited value with nothing but JSON white space around it.

    As the only element of an array, text that goes on after the object either breaks the array or adds elements.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.when(text.rlike(_OBJECT_SHAPE), alone), F.lit(False))


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]
                        + [T.StructField(CORRUPT, T.StringType())])


def _parsed_ok(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def _strip(parsed: Column, schema: T.StructType) -> Column:
    return F.struct(*[parsed[f.name].alias(f.name) for f in schema.fields])


def _from_text(flat: Column, schema: T.StructType) -> Column:
    """Fields of an object read with every field as text; nested objects are re-read the same way."""
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            nested = F.from_json(flat[f.name], _as_text(f.dataType), STRICT_JSON_OPTIONS)
            fields.append(_from_text(nested, f.dataType).alias(f.name))
        else:
            fields.append(flat[f.name].cast(f.dataType).alias(f.name))
    return F.when(_parsed_ok(flat), F.struct(*fields))


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, evaluated once per row even when later filters use them.

    Catalyst pushes a filter below the projection that defines the columns
    it tests, substituting their definitions; for a JSON parse that means one
    parse per filtered field.  Computing the columns inside a one-element
    ``inline`` (a generator) keeps them as attributes, so filters stop above
    it and the parse runs once.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def parse_object_into(df: DataFrame, text: Column, schema: T.StructType, ok_name: str,
                      value_name: str) -> DataFrame:
    """Strictly parse ``text`` as one JSON object against ``schema`` (strings and structs).

    Adds ``ok_name`` (the text is exactly one JSON object; null text is not)
    and ``value_name`` (the struct, null when not ok; string fields receive
    non-string JSON values as their JSON text).  The fast parse runs once
    per row and the lenient re-read only for rows it flagged as corrupt.
    """
    step = computed_once(df.withColumn("_jt", text), {
        "_jp": F.from_json(F.col("_jt"), _with_corrupt(schema), STRICT_JSON_OPTIONS)})
    step = (step.withColumn("_jok", F.coalesce(_parsed_ok(F.col("_jp")), F.lit(False)))
            .withColumn("_jshape", object_shaped(F.col("_jt"))))
    step = computed_once(step, {"_jf": F.when(~F.col("_jok") & F.col("_jshape"),
                                              F.from_json(F.col("_jt"), _as_text(schema),
                                                          STRICT_JSON_OPTIONS))})
    ok = F.col("_jshape") & (F.col("_jok") | F.coalesce(_parsed_ok(F.col("_jf")), F.lit(False)))
    value = (F.when(~F.col("_jshape"), F.lit(None))
             .when(F.col("_jok"), _strip(F.col("_jp"), schema))
             .otherwise(_from_text(F.col("_jf"), schema)))
    return (computed_once(step, {ok_name: ok, value_name: value})
            .drop("_jt", "_jp", "_jok", "_jshape", "_jf"))


def parse_variant_into(df: DataFrame, text: Column, ok_name: str, value_name: str) -> DataFrame:
    """Strictly parse ``text`` as one JSON object into a VARIANT (one parse per row).

    Adds ``ok_name`` and ``value_name`` (null when not ok).
    """
    step = computed_once(df, {"_vt": text, "_vv": F.try_parse_json(text)})
    ok = (object_shaped(F.col("_vt")) & F.col("_vv").isNotNull()
          & F.coalesce(F.schema_of_variant(F.col("_vv")).startswith("OBJECT<"), F.lit(False)))
    return (computed_once(step, {ok_name: ok, value_name: F.when(ok, F.col("_vv"))})
            .drop("_vt", "_vv"))


def variant_kind(v: Column, path: str) -> Column:
    """JSON kind at ``path``: OBJECT, ARRAY, STRING, BOOLEAN, a number type, VOID, or null if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def variant_string(v: Column, path: str) -> Column:
    """The JSON string at ``path``; null when absent, null or not a string."""
    return F.when(variant_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def variant_boolean(v: Column, path: str) -> Column:
    """The JSON boolean at ``path``; a quoted "true", a number or null gives null."""
    return F.when(variant_kind(v, path) == "BOOLEAN", F.try_variant_get(v, path, "boolean"))


def _is_number_kind(kind: Column) -> Column:
    return (kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
            | kind.startswith("DECIMAL"))


def variant_number(v: Column, path: str, absent=0.0) -> Column:
    """The JSON number at ``path`` as double.

    Absent or null gives ``absent``; any other non-number gives null.
    """
    kind = variant_kind(v, path)
    return (F.when(kind.isNull() | (kind == "VOID"), F.lit(absent).cast("double"))
            .when(_is_number_kind(kind), F.try_variant_get(v, path, "double")))


_FENCE = r"(?s)\A```[^\n]*\n(.*)\n[ \t\r]*```\z"


def strip_code_fence(text: Column) -> Column:
    """Trim white space and remove one enclosing Markdown code fence.

    The fence is a first line starting with three backticks (an optional
    language tag may follow) and a last line of three backticks.
    """
    trimmed = F.regexp_replace(text, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")
    return F.when(trimmed.rlike(_FENCE), F.regexp_extract(trimmed, _FENCE, 1)).otherwise(trimmed)


_NUMBER = r"\A-?[0-9.]+(E-?[0-9]+)?\z"


def number_as_written(value: Column, name: str, text: Column) -> Column:
    """A text field as its JSON object spells it, also when the field ``name`` of ``text`` is a number.

    Spark passes a number to a text field by writing it again, so ``0.00001``
    arrives as ``1.0E-5``.  Values that look like such numbers are read from
    the JSON text, unless they are quoted there.
    """
    written = F.regexp_extract(text, f'"{name}"[ \\t\\r\\n]*:[ \\t\\r\\n]*(-?[0-9][-+0-9.eE]*)', 1)
    return F.when(value.rlike(_NUMBER) & (written != ""), written).otherwise(value)

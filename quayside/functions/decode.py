"""Decode JSON payloads into typed profile columns, classifying every message.

Each payload gets a status:

* ``empty``: the value is null or zero bytes.
* ``malformed``: the bytes are not valid UTF-8, or are not exactly one JSON
  object (arrays, scalars, the literal ``null``, truncated or trailing text, a
  leading byte-order mark, single quotes, ``NaN``), or one of the expected
  fields holds a number, boolean, array or object.
* ``ok``: otherwise. Fields match by exact, case-sensitive name; a missing
  field or JSON null gives null; a repeated name takes its last value.

Everything runs as JVM expressions inside whole-stage code generation. Spark's
JSON readers stop after the first value and ignore what follows, so "exactly
one object" is checked by parsing the text wrapped as an array: ``[text]``
must hold exactly one element, and ``[text,0]`` must hold a second one. The
first fails when anything but white space follows the object, except text
starting with ``]``, which closes the array early; the second catches that
case. The object itself is the first element of ``[text]``, parsed into a
VARIANT (strict JSON; the last of repeated keys wins).

Classification and decoding end in a one-row ``inline`` generator. Filters on
the results (such as ``status = 'ok'``) then stay above the decoder instead of
being pushed into it, where they would repeat the parse for every condition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OK = "ok"
MALFORMED = "malformed"
EMPTY = "empty"

PROFILE_FIELDS = ("name", "gender", "email", "job_title")

# The text starts with a JSON object (after insignificant white space).
_OPENS_OBJECT = r"^[ \t\r\n]*\{"


def enable_duplicate_keys(spark: SparkSession) -> None:
    """Let the VARIANT parser accept repeated object keys, keeping the last one.

    Without it, any payload with a repeated key would fail to parse; JSON
    readers conventionally keep the last occurrence.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def utf8_text(value: Column) -> Column:
    """The payload as a string, or null when it is not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def fence(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator, so later filters are not pushed below it."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def with_payload_object(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_obj`` (variant of the payload object, or null) and ``_empty``.

    ``_obj`` is set only when the bytes are valid UTF-8 holding exactly one
    JSON object and nothing after it but white space.
    """
    v = F.col(value)
    text = F.col("_text")
    staged = (
        df.withColumn("_empty", v.isNull() | (F.octet_length(v) == 0))
        .withColumn("_text", utf8_text(v))
        .withColumn("_one", F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
        .withColumn("_two", F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))))
    )
    single = (
        text.rlike(_OPENS_OBJECT)
        & F.col("_one").isNotNull()
        & F.try_variant_get("_one", "$[1]", "variant").isNull()
        & F.try_variant_get("_two", "$[1]", "variant").isNotNull()
    )
    obj = F.when(F.coalesce(single, F.lit(False)), F.variant_get("_one", "$[0]", "variant"))
    return fence(staged.withColumn("_obj", obj).drop("_text", "_one", "_two"))


def field_kind(variant: Column, field: str) -> Column:
    """Type name of a top-level field: STRING, VOID (JSON null), BIGINT, ... or null when absent."""
    return F.schema_of_variant(F.variant_get(variant, f"$.{field}", "variant"))


def string_field(variant: Column, field: str) -> Column:
    """A top-level string field, unescaped; null when absent or JSON null."""
    return F.try_variant_get(variant, f"$.{field}", "string")


def classify(
    df: DataFrame,
    fields: Sequence[str] = PROFILE_FIELDS,
    value: str = "value",
) -> DataFrame:
    """Add ``status`` and one string column per field, keeping every row.

    The four profile fields are the default; any other set of top-level string
    fields can be decoded the same way. Fields of non-ok rows are null.
    """
    staged = with_payload_object(df, value)
    obj = F.col("_obj")
    strings_only = F.lit(True)
    for f in fields:
        kind = field_kind(obj, f)
        strings_only = strings_only & (kind.isNull() | kind.isin("STRING", "VOID"))
    status = (
        F.when(F.col("_empty"), F.lit(EMPTY))
        .when(obj.isNull(), F.lit(MALFORMED))
        .when(strings_only, F.lit(OK))
        .otherwise(F.lit(MALFORMED))
    )
    staged = staged.withColumn("status", status)
    ok = F.col("status") == OK
    for f in fields:
        staged = staged.withColumn(f, F.when(ok, string_field(obj, f)))
    return fence(staged.drop("_obj", "_empty"))


def decode_profiles(df: DataFrame) -> DataFrame:
    """Decode envelopes into message coordinates, status and the profile fields.

    One output row per input row, repeated rows kept.
    """
    enable_duplicate_keys(df.sparkSession)
    out = classify(df)
    return out.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        "status",
        *PROFILE_FIELDS,
    )


def top_level_fields(variant: Column) -> Column:
    """Distinct top-level field names of a payload object, sorted by code point."""
    keys = F.map_keys(F.try_variant_get(variant, "$", "map<string,variant>"))
    return F.array_sort(F.array_distinct(keys))

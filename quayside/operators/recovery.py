"""Recover profiles from payloads whose damage leaves no doubt about what was meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.decode import MALFORMED, OK, PROFILE_FIELDS, classify, enable_duplicate_keys, fence, utf8_text, with_payload_object
from quayside.functions.envelope import MESSAGE_ID

_MARK = "\ufeff"


def _field(entries: Column, name: str) -> tuple[Column, Column]:
    """The value meant by a field, and whether it stands under another spelling.

    The exact name goes before others. Of several fields that qualify the last counts.
    """
    exact = F.filter(entries, lambda e: e["key"] == name)
    plain = name.replace("_", "")
    similar = F.filter(entries, lambda e: F.regexp_replace(F.translate(e["key"], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "_", "") == plain)
    renamed = (F.size(exact) == 0) & (F.size(similar) > 0)
    return F.try_element_at(F.when(renamed, similar).otherwise(exact), F.lit(-1))["value"], renamed


def repair_profiles(archive: DataFrame) -> DataFrame:
    """Each row with its status before and after repair, and whether anything was repaired.

    Repairs, in this order: a leading byte-order mark goes; an array of exactly one
    object becomes that object; fields named like a profile field but for
    capitals A-Z and underscores get its name, unless the object has that very
    name. Nothing else is touched, values least of all. The
    result has the message id, value, old_status, status, repaired and the
    profile fields, which are null unless the status is ok.
    """
    enable_duplicate_keys(archive.sparkSession)
    before = classify(archive.select(*MESSAGE_ID, "value")).withColumnRenamed("status", "old_status").drop(*PROFILE_FIELDS)
    text = utf8_text(F.col("value"))
    marked = text.startswith(_MARK)
    text = F.when(marked, F.substring(text, 2, 2_147_483_647)).otherwise(text)
    wrapped = text.rlike(r"^[ \t\r\n]*\[") & text.rlike(r"\][ \t\r\n]*$")
    text = F.when(wrapped, F.regexp_replace(text, r"^[ \t\r\n]*\[|\][ \t\r\n]*$", "")).otherwise(text)
    opened = fence(before.withColumns({"_json": text.cast("binary"), "_opened": F.coalesce(marked | wrapped, F.lit(False))}))
    parsed = with_payload_object(opened, "_json")
    # Fields in the order of the text, repeated names included.
    fields = F.when(F.col("_obj").isNotNull(), F.map_entries(F.from_json(F.col("_json").cast("string"), "map<string,variant>")))
    parsed = fence(parsed.withColumn("_fields", fields).drop("_json", "_empty"))
    found = {f: _field(F.col("_fields"), f) for f in PROFILE_FIELDS}
    renamed, right = F.lit(False), F.col("_obj").isNotNull()
    for value, other_name in found.values():
        renamed = renamed | F.coalesce(other_name, F.lit(False))
        right = right & (value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID"))
    repaired = parsed.withColumns({
        "repaired": F.col("_obj").isNotNull() & (F.col("_opened") | renamed),
        "status": F.when(F.col("old_status") == "empty", F.col("old_status")).when(right, F.lit(OK)).otherwise(F.lit(MALFORMED)),
        **{f: F.when(right, F.try_variant_get(value, "$", "string")) for f, (value, _) in found.items()},
    })
    return fence(repaired.select(*MESSAGE_ID, "value", "old_status", "status", "repaired", *PROFILE_FIELDS))

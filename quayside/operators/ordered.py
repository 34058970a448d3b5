"""Neighbours in the order of groups that may be very large.

A window partitioned by a hot key puts the whole group in one task. When the
ordering starts with a column that can be bucketed monotonically (a time or an
offset), neighbours are found in two levels instead: inside (group, bucket),
and between the ends of neighbouring buckets. There are few of these ends, and
each bucket is bounded by its width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_in_group(
    df: DataFrame,
    group: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    value: str,
    into: str,
) -> DataFrame:
    """Add ``into`` = ``value`` of the next row in the group under ``order`` (null for the last).

    The next row is found inside the (group, bucket) first; the last row of a
    bucket takes the first value of the next non-empty bucket. ``bucket`` must
    not decrease along ``order``.
    """
    b = df.withColumn("_bucket", bucket)
    ordered = [F.col(c) if isinstance(c, str) else c for c in order]
    local = b.withColumn("_next_local", F.lead(value).over(Window.partitionBy(*group, "_bucket").orderBy(*ordered)))
    firsts = (
        b.groupBy(*group, "_bucket")
        .agg(F.min_by(F.col(value), F.struct(*ordered)).alias("_first"))
        .withColumn("_next_bucket_first", F.lead("_first").over(Window.partitionBy(*group).orderBy("_bucket")))
        .drop("_first")
    )
    return (
        local.join(firsts, [*group, "_bucket"])
        .withColumn(into, F.coalesce("_next_local", "_next_bucket_first"))
        .drop("_bucket", "_next_local", "_next_bucket_first")
    )

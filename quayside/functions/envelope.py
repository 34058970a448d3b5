"""The topic envelope: the fixed seven-column shape of every topic and archive.

A message is identified by (topic, partition, offset). Repeated rows with the
same id are copies of one message (files read twice, log shipping), while equal
payloads under different ids are separate messages and are never merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
MESSAGE_ID = ["topic", "partition", "offset"]

# Kafka timestamp types carried in timestampType.
CREATE_TIME = 0
LOG_APPEND_TIME = 1


def envelope(df: DataFrame) -> DataFrame:
    """Project a frame onto the envelope columns, in envelope order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message id, for counting.

    Rows that share an id are copies of one message (files read twice, log
    shipping), so they are equal in every column and ``distinct`` keeps one
    per id. It plans as a hash aggregate with a map-side partial step, so one
    copy per id per task crosses the network. Callers project the few columns
    they need (digests and lengths rather than payloads) before calling it.
    For an output that must hold exactly one row per id whatever the copies
    contain, use ``one_row_per_id``.
    """
    return df.distinct()


def one_row_per_id(df: DataFrame) -> DataFrame:
    """Exactly one row per message id, any copy."""
    return df.dropDuplicates(MESSAGE_ID)


def payload_bytes(col: str = "value") -> Column:
    """Length of a binary payload in bytes; null stays null."""
    return F.octet_length(F.col(col))


def sha256_hex(col: str = "value") -> Column:
    """Lower-case hex SHA-256 of the payload bytes."""
    return F.sha2(F.col(col), 256)


def utc_date(col: str = "timestamp") -> Column:
    """UTC calendar date of a zoned timestamp, independent of the session zone.

    Days are counted from the epoch with a floor, so instants before 1970 land
    on their own UTC date.
    """
    day_us = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(day_us)).cast("int"))


def utc_hour_start(col: str = "timestamp") -> Column:
    """Start of the UTC hour holding a timestamp.

    Microseconds since the epoch are floored to a whole hour, so the result does
    not depend on the session time zone and pre-1970 instants floor downwards.
    """
    us = F.unix_micros(F.col(col))
    hour_us = F.lit(3_600_000_000)
    return F.timestamp_micros(us - F.pmod(us, hour_us))


def utc_minute_start(col: str = "timestamp") -> Column:
    """Start of the UTC minute holding a timestamp."""
    us = F.unix_micros(F.col(col))
    minute_us = F.lit(60_000_000)
    return F.timestamp_micros(us - F.pmod(us, minute_us))

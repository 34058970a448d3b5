"""Analytics over decoded profile messages.

Payloads are decoded first, in a narrow projection, and only the small decoded
columns are shuffled when messages are deduplicated by id; the raw payload
bytes (up to tens of kilobytes each) never cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.decode import OK, PROFILE_FIELDS, classify, enable_duplicate_keys
from quayside.functions.envelope import MESSAGE_ID, utc_date
from quayside.functions.lineage import materialize
from quayside.operators.ordered import next_in_group
from quayside.functions.normalize import email_domain, email_key, gender_norm, name_norm, title_norm

# Logarithm of a distinct-count sketch's entries; counts of fewer items are exact.
SKETCH_BITS = 14


def ok_profiles(archive: DataFrame, *extra: str, fields: Sequence[str | Column] = PROFILE_FIELDS, near: Sequence[str] = ()) -> DataFrame:
    """Distinct messages whose payload decodes as a profile (status ok).

    Removing copies shuffles each message's id, ``extra`` columns and
    ``fields``, which may be computed from the profile's. With ``near``,
    messages equal in those columns come to the same task, so that grouping by
    them afterwards needs no shuffle of its own.
    """
    enable_duplicate_keys(archive.sparkSession)
    decoded = classify(archive.select(*MESSAGE_ID, "value", *extra))
    ok = decoded.where(F.col("status") == OK).select(*MESSAGE_ID, *extra, *fields)
    return (ok.repartition(*near) if near else ok).distinct()


def profile_digest() -> Column:
    """SHA-256 of the four profile fields together; equal where all are, null equal to null."""
    # Lengths in front keep ("ab", "c") and ("a", "bc") apart.
    parts = [F.coalesce(F.concat(F.octet_length(f), F.lit(":"), F.col(f)), F.lit("-")) for f in PROFILE_FIELDS]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def profiles_not_carried(records: DataFrame, topic: DataFrame) -> DataFrame:
    """The distinct profiles of ``records`` that no decodable message of ``topic`` has, null equal to null."""
    enable_duplicate_keys(topic.sparkSession)
    carried = classify(topic.select("value")).where(F.col("status") == OK)
    return records.select(*PROFILE_FIELDS).subtract(carried.select(*PROFILE_FIELDS))


def distinct_estimate(df: DataFrame, keys: list[str], item: str, out: str) -> DataFrame:
    """Distinct non-null ``item`` per group, from one bounded theta sketch each.

    A group with fewer items than the sketch has entries is counted exactly; a
    larger one is estimated to within about one percent.
    """
    sketch = F.theta_sketch_agg(item, SKETCH_BITS)
    present = df.where(F.col(item).isNotNull())
    return present.groupBy(*keys).agg(F.theta_sketch_estimate(sketch).cast("bigint").alias(out))


def approx_distinct_emails(archive: DataFrame) -> DataFrame:
    """Estimated distinct people (normalised emails) per topic."""
    p = ok_profiles(archive).select("topic", email_key(F.col("email")).alias("email_key"))
    return distinct_estimate(p, ["topic"], "email_key", "distinct_emails")


def email_domain_counts(archive: DataFrame) -> DataFrame:
    """Messages and distinct people per email domain and topic."""
    p = ok_profiles(archive).withColumn("email_key", email_key(F.col("email"))).where(
        F.col("email_key").isNotNull()
    )
    return (
        p.withColumn("domain", email_domain(F.col("email_key")))
        .groupBy("topic", "domain")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("email_key").alias("distinct_emails"))
    )


def job_title_counts(archive: DataFrame) -> DataFrame:
    """Messages and distinct people per normalised job title, all topics together."""
    p = ok_profiles(archive).select(
        title_norm(F.col("job_title")).alias("title_norm"), email_key(F.col("email")).alias("email_key")
    )
    return (
        p.where(F.col("title_norm").isNotNull())
        .groupBy("title_norm")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("email_key").alias("distinct_emails"))
    )


def job_title_daily_counts(archive: DataFrame) -> DataFrame:
    """Messages per UTC day and normalised job title."""
    p = ok_profiles(archive, "timestamp").select(
        utc_date().alias("msg_date"), title_norm(F.col("job_title")).alias("title_norm")
    )
    return (
        p.where(F.col("title_norm").isNotNull())
        .groupBy("msg_date", "title_norm")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def gender_value_profile(archive: DataFrame) -> DataFrame:
    """How raw gender spellings group once case and surrounding spaces are ignored."""
    p = ok_profiles(archive).select("gender", gender_norm(F.col("gender")).alias("gender_norm"))
    return p.groupBy("gender_norm").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("gender").alias("raw_variants")
    )


def email_name_conflicts(archive: DataFrame) -> DataFrame:
    """Email addresses that arrive with two or more distinct normalised names."""
    p = ok_profiles(archive).select(
        email_key(F.col("email")).alias("email_key"), name_norm(F.col("name")).alias("name_norm")
    )
    counted = p.where(F.col("email_key").isNotNull() & F.col("name_norm").isNotNull())
    return (
        counted.groupBy("email_key")
        .agg(F.count_distinct("name_norm").alias("names"), F.count(F.lit(1)).alias("messages"))
        .where(F.col("names") >= 2)
    )


def record_landing_match(records: DataFrame, archive: DataFrame) -> DataFrame:
    """For each source record, the decodable messages carrying exactly its four values.

    Messages and records are compared by a digest of these values, so that no
    text is shuffled. Messages are first counted per digest (a partial
    aggregation, so a payload resent millions of times becomes one row).
    """
    messages = ok_profiles(archive, fields=[profile_digest().alias("_profile")])
    counts = messages.groupBy("_profile").agg(F.count(F.lit(1)).alias("_n"))
    wanted = records.select("record_id", profile_digest().alias("_wanted"))
    # Null-safe equality shuffles the counts apart from their grouping. Spark can then split a profile that very many records share.
    return wanted.join(counts, F.col("_wanted").eqNullSafe(F.col("_profile")), "left").select(
        "record_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("landed_messages")
    )


# Ordering buckets for a person's messages: one UTC minute of message time.
_VERSION_BUCKET_US = 60_000_000


def _runs(archive: DataFrame) -> DataFrame:
    """Runs of equal (name, gender, job_title) among a person's messages of one minute.

    One row per run: its number ``run`` of ``runs`` in the minute, its values,
    the ``last`` ones of the minute (null if it has no other run), its first
    ``timestamp``, and the ``place`` of its first message among that minute's
    ``size`` messages. One shuffle by person and minute serves both the removal
    of copies and the ordering.
    """
    minute = F.floor(F.unix_micros("timestamp") / F.lit(_VERSION_BUCKET_US))
    person = [email_key(F.col("email")).alias("email_key"), minute.alias("_bucket")]
    p = ok_profiles(archive, "timestamp", fields=[*PROFILE_FIELDS, *person], near=["email_key", "_bucket"])
    so_far = Window.partitionBy("email_key", "_bucket").orderBy("timestamp", *MESSAGE_ID)
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = (
        p.where(F.col("email_key").isNotNull())
        .withColumn("vals", F.struct("name", "gender", "job_title"))
        .withColumn("_starts", (~F.col("vals").eqNullSafe(F.lag("vals").over(so_far))).cast("int"))
        .withColumn("last", F.last("vals").over(whole))
        .withColumn("place", F.row_number().over(so_far))
        .withColumn("size", F.count(F.lit(1)).over(whole))
    )
    numbered = placed.withColumn("run", F.sum("_starts").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.withColumn("runs", F.sum("_starts").over(whole)).where("_starts = 1")
    last = F.when(F.col("runs") > 1, F.col("last")).alias("last")
    return materialize(runs.select("email_key", "_bucket", "run", "runs", "vals", last, "timestamp", "place", "size"))


def profile_versions(archive: DataFrame) -> DataFrame:
    """Change history per person: one row per run of equal (name, gender, job_title).

    Messages of one person are ordered by (timestamp, topic, partition,
    offset). A very active address (a test record resent all day) must not land
    in one task, so runs are found within each (person, minute) bucket first.
    Only the first run of each bucket is then compared with the bucket before,
    and may turn out to go on from there. Later runs always start a version.
    """
    runs = _runs(archive)
    # Ordered by a column that the result needs anyway, so that all uses of ``first`` read the same shuffle.
    by_minute = Window.partitionBy("email_key").orderBy("timestamp")
    earlier = by_minute.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_minute.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = (
        runs.where("run = 1")
        .withColumns({"run": F.lit(1), "place": F.lit(1)})
        .withColumn("_goes_on", F.col("vals").eqNullSafe(F.lag(F.coalesce("last", "vals")).over(by_minute)).cast("int"))
        .withColumn("_versions", F.coalesce(F.sum(F.col("runs") - F.col("_goes_on")).over(earlier), F.lit(0)) - F.col("_goes_on"))
        .withColumn("_before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .withColumn("_messages", F.sum("size").over(whole))
    )
    counts = first.where("runs > 1").select("email_key", "_bucket", "_versions", "_before", "_messages")
    later = runs.where("run > 1").join(counts, ["email_key", "_bucket"])
    # A version has the messages from its own first one up to the next version's.
    versions = first.where("_goes_on = 0").drop("_goes_on").unionByName(later).select(
        "email_key",
        "_bucket",
        (F.col("_versions") + F.col("run")).cast("int").alias("version"),
        "vals",
        F.struct("timestamp", (F.col("_before") + F.col("place")).alias("place")).alias("_start"),
        "_messages",
    )
    with_next = next_in_group(versions, ["email_key"], F.col("_bucket"), ["version"], "_start", "_next")
    return with_next.select(
        "email_key",
        "version",
        "vals.name",
        "vals.gender",
        "vals.job_title",
        F.col("_start.timestamp").alias("valid_from"),
        F.col("_next.timestamp").alias("valid_to"),
        (F.coalesce("_next.place", F.col("_messages") + 1) - F.col("_start.place")).alias("messages"),
    )


def latest_profiles(decoded_ok: DataFrame) -> DataFrame:
    """The latest profile per email_key among distinct ok messages.

    Latest means greatest timestamp, ties broken by greatest topic, partition
    and offset. ``max_by`` is a partial aggregate, so each task ships one
    candidate per person.
    """
    p = decoded_ok.withColumn("email_key", email_key(F.col("email"))).where(F.col("email_key").isNotNull())
    order = F.struct("timestamp", "topic", "partition", "offset")
    winner = F.max_by(
        F.struct("name", "gender", "email", "job_title", "topic", "partition", "offset", "timestamp"), order
    )
    return p.groupBy("email_key").agg(winner.alias("_w")).select(
        "email_key",
        F.col("_w.name").alias("name"),
        F.col("_w.gender").alias("gender"),
        F.col("_w.email").alias("email"),
        F.col("_w.job_title").alias("job_title"),
        F.col("_w.topic").alias("topic"),
        F.col("_w.partition").alias("msg_partition"),
        F.col("_w.offset").alias("msg_offset"),
        F.col("_w.timestamp").alias("updated_at"),
    )

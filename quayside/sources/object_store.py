"""Settings for archiving to S3-compatible object storage through Hadoop's S3A.

The archiver itself is unchanged: give it ``s3a://bucket/...`` URIs for the
data and the checkpoint (kept under separate paths). These settings select
path-style access with static keys, and keep TLS on unless it is turned off
explicitly. Credentials go only into the Hadoop configuration, never into
paths, table names or the archive.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def s3a_settings(
    endpoint: str | None,
    access_key: str,
    secret_key: str,
    *,
    tls: bool = True,
    path_style: bool = True,
    bucket: str | None = None,
) -> dict[str, str]:
    """Hadoop S3A settings, optionally scoped to one bucket.

    Per-bucket keys (``fs.s3a.bucket.<name>.*``) keep these credentials from
    applying to other buckets the job reads.
    """
    prefix = f"fs.s3a.bucket.{bucket}." if bucket else "fs.s3a."
    conf = {
        "fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        f"{prefix}aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
        f"{prefix}access.key": access_key,
        f"{prefix}secret.key": secret_key,
        f"{prefix}path.style.access": "true" if path_style else "false",
        f"{prefix}connection.ssl.enabled": "true" if tls else "false",
    }
    if endpoint:
        conf[f"{prefix}endpoint"] = endpoint
    return conf


def apply_s3a_settings(spark: SparkSession, endpoint: str | None, access_key: str, secret_key: str, **kwargs) -> None:
    """Set the S3A settings on the session's Hadoop configuration."""
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    for k, v in s3a_settings(endpoint, access_key, secret_key, **kwargs).items():
        hconf.set(k, v)


def spark_conf_entries(settings: dict[str, str]) -> dict[str, str]:
    """The same settings as ``spark.hadoop.*`` entries for a session builder or spark-submit."""
    return {f"spark.hadoop.{k}": v for k, v in settings.items()}

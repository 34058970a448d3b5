"""S3A settings for the archiver."""

from __future__ import annotations

import pytest

from quayside.plans.publishing import object_store_archive
from quayside.sources.object_store import s3a_settings, spark_conf_entries


def test_tls_on_by_default_and_path_style():
    # Made-up credentials for the test.
    s = s3a_settings("minio:9000", "AKIAEXAMPLE", "not-a-secret")
    assert s["fs.s3a.connection.ssl.enabled"] == "true"
    assert s["fs.s3a.path.style.access"] == "true"
    assert s["fs.s3a.endpoint"] == "minio:9000"
    assert s3a_settings(None, "a", "b", tls=False)["fs.s3a.connection.ssl.enabled"] == "false"


def test_bucket_scoped_keys():
    s = s3a_settings(None, "a", "b", bucket="archive")
    assert s["fs.s3a.bucket.archive.access.key"] == "a"
    assert "fs.s3a.access.key" not in s
    assert all(k.startswith("spark.hadoop.") for k in spark_conf_entries(s))


def test_archive_under_uris_resumes_from_its_checkpoint(spark, data_root, work_dir):
    rows = spark.read.parquet(f"{data_root}/sf0.001/topic_messages.parquet")
    rows.write.parquet(f"{work_dir}/topic_messages.parquet")
    uris = {"data_uri": f"file://{work_dir}/bucket/data", "checkpoint_uri": f"file://{work_dir}/bucket/checkpoint"}
    first = object_store_archive(spark, work_dir, **uris)
    assert first.exceptAll(rows).count() == 0 and first.count() == rows.count()
    rows.limit(7).write.mode("append").parquet(f"{work_dir}/topic_messages.parquet")
    assert object_store_archive(spark, work_dir, **uris).count() == rows.count() + 7


def test_object_store_needs_uris(spark, data_root):
    with pytest.raises(ValueError):
        object_store_archive(spark, f"{data_root}/sf0.001", endpoint="minio:9000", access_key="a", secret_key="b")

"""Where jobs keep their checkpoints, archives and result tables.

Jobs write into the cluster's shared checkpoint folder: the one the session
names in ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).
Nothing is written to a machine-local temporary folder, which executors on
other hosts could not see.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """A fresh folder for one job run, with named subfolders."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> Workspace:
        return cls(f"{shared_root(spark)}/quayside/{job}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

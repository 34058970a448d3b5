"""From raw documents to a deduplicated, mixed and encoded training corpus.

Each stage takes (spark, docs, data_dir) and returns a table, which is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import bpe, lines, mixing, near_duplicates, toxicity
from quayside.llm.tables import keep
from quayside.sources.tables import read_table


def _small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a thousand at a time. Spark's ten thousand would take a worker hundreds of MB."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that a classifier trained on the labels table doesn't call toxic."""
    _small_batches(spark)
    model = toxicity.learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of each line; documents left without any text go."""
    return lines.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    _small_batches(spark)
    stay = near_duplicates.group_near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(stay, "doc_id", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the sources at their target weights; what is taken twice is there twice."""
    _small_batches(spark)
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document: doc_id, ids and the text they decode to."""
    _small_batches(spark)
    return bpe.encode_documents(docs, bpe.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

"""Mix sources to target weights, in blocks of a fixed number of words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import DOCUMENT_COLUMNS, keep
from quayside.llm.words import WORD_PATTERN, mix
from quayside.sources.tables import read_table

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: The mix has this many times the words of all documents,
SHARE = 1.5
#: and no source gives its own words more often than this.
MOST = 2
BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 16
#: A source's documents are laid out in stretches of about this many words, each numbered by a task of its own.
_STRETCH_WORDS = 1 << 18
_SLOTS_A_ROW = 1 << 14


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _version(documents: DataFrame) -> Column:
    return F.xxhash64(*(c for c in DOCUMENT_COLUMNS if c in documents.columns)).alias("version")


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source: its number (from 1), size and target in words.

    ``sized`` has source and size. The words of the mix are shared out by
    weight; a source stops at ``most`` times its size, and the others share by
    weight what it leaves, until none is above. There is one row for each
    source, so the windows without a key see few rows.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("need", "source_no")
    so_far = by_need.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return (
        sizes.withColumn("source_no", F.row_number().over(by_name).cast("long"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        # Words a unit of weight gets when this source stops; sources stop in this order.
        .withColumn("need", F.col("most") / F.col("weight"))
        .withColumn("all_size", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("left", F.col("all_size") * F.lit(float(share)) - F.sum("most").over(so_far) + F.col("most"))
        .withColumn("open", F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(so_far) + F.col("weight"))
        .withColumn("share", F.col("left") / F.col("open"))
        .withColumn("level", F.min(F.when(F.col("share") <= F.col("need"), F.struct("need", "source_no", "share"))).over(Window.partitionBy())["share"])
        .withColumn("target", F.when(F.col("level").isNull(), F.col("most")).otherwise(F.least("most", F.col("weight") * F.col("level"))))
        .select("source_no", "source", "source_size", "target")
    )


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0..size-1, one for each key, puts each index.

    Four rounds of a Feistel network permute the next power of four; indexes
    that land outside go round again until they are inside.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + mix(k * np.uint64(4) + np.uint64(turn + 1))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _blocks_of_slots(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for row in part.itertuples():
            slot = np.arange(row.first, row.last)
            times, index = np.divmod(slot, row.blocks)
            n = len(slot)
            key = mix((times + row.source_no * 64).astype(np.uint64) + np.uint64(row.seed))
            block = permuted(index, np.full(n, row.blocks), key)
            drawn = mix(slot.astype(np.uint64) + mix(np.full(n, row.source_no + row.seed, np.uint64)))
            yield pd.DataFrame({"source_no": row.source_no, "slot": slot, "shard": (drawn % np.uint64(row.shards)).astype(np.int64), "block": block})


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 7) -> DataFrame:
    """Slots of the mix: source_no, slot (its number within the source), shard and block.

    A source gets as many slots as its target has blocks. Each slot falls into
    an output shard at random, so a shard's counts of the sources are a
    multinomial draw by target weight, given that all shards together meet
    every target. A slot's block comes from a pseudorandom permutation of the
    source's blocks, another one each time round, so no block repeats before
    all have been used. The same seed gives the same mix.
    """
    quota = (
        targets.where("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words).cast("long"))
        .withColumn("quota", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
        .withColumn("shards", F.greatest(F.lit(1), F.ceil(F.sum("quota").over(Window.partitionBy()) / shard_slots)).cast("long"))
        .where("quota > 0")
    )
    runs = quota.select(
        "source_no", "blocks", "quota", "shards", F.explode(F.sequence(F.lit(0), F.floor((F.col("quota") - 1) / _SLOTS_A_ROW))).alias("run")
    )
    rows = runs.select(
        "source_no",
        "blocks",
        "shards",
        F.lit(seed).alias("seed"),
        (F.col("run") * _SLOTS_A_ROW).alias("first"),
        F.least("quota", (F.col("run") + 1) * _SLOTS_A_ROW).alias("last"),
    )
    # With a number of tasks of its own, since the few short rows here become many.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "source_no", "first").mapInPandas(_blocks_of_slots, "source_no long, slot long, shard long, block long")


def lay_out(sized: DataFrame) -> DataFrame:
    """Add ``start``, the number of words before each document in its source.

    ``sized`` has source_no, source_size, doc_id, size and version. Large sources
    are numbered in many stretches, so no task sees a whole source.
    """
    stretches = F.floor(F.col("source_size") / _STRETCH_WORDS) + 1
    spread = sized.withColumn("stretch", F.pmod(F.xxhash64("doc_id", "version"), stretches))
    before = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("source_no", "stretch").orderBy("doc_id", "size", "version").rowsBetween(Window.unboundedPreceding, -1)
    bases = spread.groupBy("source_no", "stretch").agg(F.sum("size").alias("n")).select("source_no", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return (
        spread.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(bases, ["source_no", "stretch"])
        .withColumn("start", F.col("base") + F.col("inner"))
        .drop("stretch", "inner", "base")
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST,
    block_words: int = BLOCK_WORDS,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Choose the words of a mix of ``share`` times all words, with the sources at their target weights.

    ``documents`` has doc_id, text and source; other columns are ignored.
    Returns two tables. The first has one row per document: doc_id, size in
    words, source_size, target (of its source), taken (words that the mix takes
    from it, repeats counted), shards (the number of output shards that hold some of
    them), start (its place in its source) and version (a hash that tells
    documents of equal doc_id apart). The second has the blocks that the mix
    takes: source_no, block, times and shards (the output shard of each time).

    A null text has no words and gives none. Documents without a source are one
    source of their own, the last. Rows with equal doc_id are documents of
    their own. An empty table gives empty results.
    """
    sized = keep(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), _version(documents)), "mixing-sizes")
    targets = keep(source_targets(sized, weights, share, most), "mixing-targets")
    placed = lay_out(sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source"))
    placed = keep(placed.withColumn("row", F.monotonically_increasing_id()), "mixing-layout")
    used = keep(draw_slots(targets, block_words, seed=seed).groupBy("source_no", "block").agg(
        F.count("*").alias("times"), F.sort_array(F.collect_list("shard")).alias("shards")
    ), "mixing-blocks")
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.where("size > 0").select(
        "row", "source_no", "start", "size", F.explode(F.sequence(F.floor(F.col("start") / block_words), last)).alias("block")
    )
    inside = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words) - F.greatest("start", F.col("block") * block_words)
    taken = pieces.join(used, ["source_no", "block"]).groupBy("row").agg(
        F.sum(inside * F.col("times")).alias("taken"), F.size(F.array_distinct(F.flatten(F.collect_set("shards")))).alias("shards")
    )
    out = placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("shards", F.lit(0)).cast("long").alias("shards"), "source_no", "start", "version",
    )
    return out, used


def _cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import re

    word = re.compile(WORD_PATTERN)
    for part in parts:
        texts = []
        for row in part.itertuples():
            ends = [m.end() for m in word.finditer(row.text)]
            at = [0, *ends[:-1], len(row.text)]
            texts.append("".join(row.text[at[a] : at[min(b, len(ends))]] for a, b in zip(row.firsts, row.lasts, strict=True)))
        yield part.assign(text=texts).drop(columns=["firsts", "lasts"])


def mixed_documents(documents: DataFrame, block_words: int = BLOCK_WORDS, **how: object) -> DataFrame:
    """The documents of a mix, with the columns of ``documents`` (doc_id, text, lang, source, n_chars).

    What the mix takes once from a document is one row, with the untouched text
    if that is all of it; what it takes again is a second row. A document from
    which it takes nothing has no row, nor has one without a doc_id.
    """
    documents = documents.where("doc_id IS NOT NULL").select(*DOCUMENT_COLUMNS)
    chosen, used = mix_sources(documents, block_words=block_words, **how)
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = chosen.where("taken > 0").select("doc_id", "version", "source_no", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    again = pieces.join(used, ["source_no", "block"]).withColumn("turn", F.explode(F.sequence(F.lit(1), F.col("times"))))
    spans = F.sort_array(F.collect_list(F.struct(
        F.greatest(F.lit(0), F.col("block") * block_words - F.col("start")).alias("a"),
        F.least("size", (F.col("block") + 1) * block_words - F.col("start")).alias("b"),
    )))
    cuts = again.groupBy("doc_id", "version", "size", "start", "source_no", "turn").agg(spans.alias("spans")).select(
        "doc_id", "version", F.col("spans.a").alias("firsts"), F.col("spans.b").alias("lasts")
    )
    columns = documents.columns
    # Should an id repeat, each of its texts has its own cuts; only equal rows share theirs.
    rows = documents.withColumn("version", _version(documents)).dropDuplicates(["doc_id", "version"]).join(cuts, ["doc_id", "version"])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    cut = rows.select(*columns, "firsts", "lasts").mapInPandas(_cut, fields)
    return cut.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)).select(*columns)


def _pack(parts: Iterator[pd.DataFrame], block_words: int) -> Iterator[pd.DataFrame]:
    import re

    word = re.compile(WORD_PATTERN)
    for part in parts:
        for row in part.itertuples():
            words = word.findall(row.text)
            first = row.start // block_words
            ends = [0, *range((first + 1) * block_words - row.start, len(words), block_words), len(words)]
            pieces = [" ".join(words[a:b]) for a, b in zip(ends, ends[1:])]
            yield pd.DataFrame({"source_no": row.source_no, "block": range(first, first + len(pieces)), "start": row.start, "piece": pieces})


def mixed_blocks(documents: DataFrame, block_words: int = BLOCK_WORDS, **how: object) -> DataFrame:
    """The mix as training data: its output shards, filled with blocks of ``block_words`` words.

    Returns shard, place (the block's place in its shard, a random number),
    source_no, block and text. A source's documents follow each other without a
    gap, so a block may hold the end of one and the start of the next; only a
    source's last block is shorter. Each shard has the sources in proportions
    drawn by their targets. Write the result by shard, ordered by place.
    """
    chosen, used = mix_sources(documents, block_words=block_words, **how)
    # The version covers the doc_id, so documents without one find their rows too.
    texts = documents.select(_version(documents), "text").dropDuplicates(["version"])
    rows = chosen.where("taken > 0").select("version", "source_no", "start").join(texts, "version").select("source_no", "start", "text")
    pieces = rows.mapInPandas(lambda parts: _pack(parts, block_words), "source_no long, block long, start long, piece string")
    parts = F.sort_array(F.collect_list(F.struct("start", "piece")))
    blocks = pieces.join(used, ["source_no", "block"]).groupBy("source_no", "block", "shards").agg(F.array_join(parts["piece"], " ").alias("text"))
    turns = blocks.select("source_no", "block", "text", F.posexplode("shards").alias("turn", "shard"))
    return turns.select("shard", F.xxhash64("source_no", "block", "turn").alias("place"), "source_no", "block", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the production mix takes."""
    mixed, _ = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "shards")

"""Exact top-k search by inner product, reading sorted lists in order only."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.sources.tables import read_table

#: Tasks get blocks of at most about so many queries and vectors, and of so many components.
QUERY_BLOCK, VECTOR_BLOCK, BLOCK_VALUES = 1 << 16, 1 << 17, 1 << 23
#: Within a task, they meet in strips of these sizes.
QUERY_ROWS, VECTOR_ROWS = 1024, 8192
#: Shares of every list that are read before the bounds are looked at again.
DEPTHS = (0.8, 0.95, 1.0)


def read_lists(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield for each query its number and the rows of ``vectors`` that may be among its k best.

    Every component has a list of all vectors, sorted by that component. A
    query reads the lists of its positive components from the top and those of
    its negative ones from the bottom, all to the same depth. An unread
    component lies between the last value read and the list's far end, which
    bounds the vector's score from above and below. A vector whose upper bound
    is under the k-th highest lower bound cannot qualify. A query stops reading
    when few vectors are left. Bounds are sums over components, so all queries
    at one depth get theirs from the same tables. ``own`` marks the pairs of a
    query and itself, which don't count.
    """
    n = len(vectors)
    lists = np.sort(vectors, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    reading = np.arange(len(queries))
    for depth in DEPTHS:
        read = int(np.ceil(depth * n))
        top, bottom = lists[n - read], lists[read - 1]
        upper = up[reading] @ np.maximum(vectors, top).T + down[reading] @ np.minimum(vectors, bottom).T
        lower = up[reading] @ np.where(vectors >= top, vectors, lists[0]).T
        lower += down[reading] @ np.where(vectors <= bottom, vectors, lists[-1]).T
        upper[own[reading]] = lower[own[reading]] = -np.inf
        least = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(len(lower), -np.inf)
        # Sums of large components are rounded; a little slack keeps the bounds safe.
        left = upper >= (least - 1e-9 * np.abs(least))[:, None]
        stop = (left.sum(axis=1) <= max(8 * k, n // 16)) | (depth == 1)
        for i in np.flatnonzero(stop):
            yield int(reading[i]), np.flatnonzero(left[i] & ~own[reading[i]])
        reading = reading[~stop]
        if not len(reading):
            return


def _pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id", kind="stable")
    values = np.stack(list(rows.vector)).astype(np.int64)
    # The narrowest integers that hold them all.
    kind = next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= values.min() and values.max() <= np.iinfo(t).max)
    ids = rows.vec_id.to_numpy(np.int64).tobytes()
    return pd.DataFrame({"length": [key[0]], "block": [key[1]], "ids": [ids], "vectors": [values.astype(kind).tobytes()]})


def _unpack(length: int, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block in rising order, and their vectors."""
    found = np.frombuffer(ids, np.int64)
    return found, np.frombuffer(vectors, f"i{len(vectors) // (len(found) * length)}").reshape(-1, length).astype(np.int64)


def _best(ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, asked: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """The k best of a block for each query of another, strip by strip."""
    for a in range(0, len(asked), QUERY_ROWS):
        own_ids, strip = query_ids[a : a + QUERY_ROWS], asked[a : a + QUERY_ROWS]
        met = []
        for b in range(0, len(values), VECTOR_ROWS):
            near_ids, near = ids[b : b + VECTOR_ROWS], values[b : b + VECTOR_ROWS]
            for i, rows in read_lists(near.astype(float), strip.astype(float), own_ids[:, None] == near_ids, k):
                score = near[rows] @ strip[i]
                best = np.argsort(-score, kind="stable")[:k]
                met.append((np.full(len(best), i), near_ids[rows[best]], score[best]))
        query, vec_id, score = (np.concatenate(x) for x in zip(*met, strict=True))
        found = pd.DataFrame({"query": query, "query_id": own_ids[query], "vec_id": vec_id, "score": score})
        found = found.sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
        yield found[found.groupby("query").cumcount() < k].drop(columns="query")


def block_numbers(queries: int, vectors: int, longest: int, cores: int) -> tuple[int, int]:
    """How many blocks of queries and of vectors to make: as few as tasks can hold, but one of vectors for each core if there is enough for them."""
    fit = BLOCK_VALUES // max(1, longest) + 1
    return queries // min(QUERY_BLOCK, fit) + 1, max(vectors // min(VECTOR_BLOCK, fit) + 1, min(vectors // VECTOR_ROWS, cores))


def _blocks(vectors: DataFrame, number: int) -> DataFrame:
    block = F.pmod(F.xxhash64("vec_id"), F.lit(number)).alias("block")
    keyed = vectors.select(F.size("vector").alias("length"), block, "vec_id", "vector")
    return keyed.groupBy("length", "block").applyInPandas(_pack, "length int, block long, ids binary, vectors binary")


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query.

    ``vectors`` has vec_id and vector, an array of whole numbers; ``is_query``
    tells which rows are queries, and every row is a candidate but those with
    the query's own vec_id. Returns query_id, rank (from 1), vec_id and score;
    equal scores go to the smaller vec_id. A query with fewer candidates gets
    them all. Vectors meet those of equal length only; null and empty ones and
    those without a vec_id take no part. An empty table gives an empty result.

    Every block of queries meets every block of vectors in a task of its own,
    which passes on k rows for each query. Small tables are cut into a block
    for each core; large ones into blocks as large as a task can hold, so that
    there are few tasks and vectors are copied to few of them.
    """
    vectors = vectors.where("size(vector) > 0 AND vec_id IS NOT NULL")
    queries = vectors.where(is_query)
    rows, longest = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_queries, n_vectors = block_numbers(queries.count(), rows, longest or 0, vectors.sparkSession.sparkContext.defaultParallelism)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = _blocks(queries, n_queries).withColumnsRenamed({"block": "q", "ids": "query_ids", "vectors": "queries"}).withColumn("v", every(n_vectors))
    right = _blocks(vectors, n_vectors).withColumnRenamed("block", "v").withColumn("q", every(n_queries))

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                yield from _best(*_unpack(row.length, row.ids, row.vectors), *_unpack(row.length, row.query_ids, row.queries), k)

    pairs = left.join(right, ["length", "q", "v"]).repartition(n_queries * n_vectors, "q", "v")
    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and vector: each component times ``scale``, rounded down; vectors with a null or non-finite one are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", vector.alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    return top_k(whole_vectors(read_table(spark, data_dir, "embeddings")), F.col("vec_id") % 50 == 0, 5)

"""Rank documents for many queries at once, adding up what the queries share only once per document."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.llm.tables import keep, texts_by_id
from quayside.sources.tables import read_table

#: A term is a run of ASCII letters, digits and characters outside ASCII. Only A-Z are lower-cased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Queries are answered in blocks of about so many terms, which bounds what a task holds.
BLOCK_TERMS = 1 << 15
#: Terms of a query are looked at together with so many of their neighbours when shared pairs are mined.
NEIGHBOURS = 64
#: A task holds about so many partial sums at once.
SUMS = 1 << 22
#: The best documents of a query are first merged in so many groups of tasks.
MERGES = 64


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text, with their repeats, as UTF-8."""
    return _TERM.findall((text or "").encode("utf-8").lower())


@dataclass
class SharingPlan:
    """How to add up the scores of a block of queries.

    Nodes are numbered: first the terms, then pairs of earlier nodes, level by
    level. ``levels`` holds the left and right parts of each level's nodes.
    A query's score is the sum of its ``parts``.
    """

    queries: list[int]
    terms: list[bytes]
    levels: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray
    starts: np.ndarray

    @property
    def nodes(self) -> int:
        return len(self.terms) + sum(len(left) for left, _ in self.levels)


def plan_sharing(queries: dict[int, set[bytes]]) -> SharingPlan:
    """Mine the term sets that several queries share, and build each out of smaller ones.

    The two nodes that most queries have in common become one node, in all
    queries at once. This repeats until no two queries share a pair. Every
    node is a set of terms whose sum is then made once for each document.
    """
    spread = Counter(t for terms in queries.values() for t in terms)
    terms = sorted(spread, key=lambda t: (-spread[t], t))
    number = {t: i for i, t in enumerate(terms)}
    left_over = [{number[t] for t in queries[q]} for q in queries]
    levels, nodes = [], len(terms)
    while True:
        holders: dict[int, set[int]] = defaultdict(set)
        pairs: Counter[tuple[int, int]] = Counter()
        for q, parts in enumerate(left_over):
            ordered = sorted(parts)
            for i, a in enumerate(ordered):
                holders[a].add(q)
                pairs.update((a, b) for b in ordered[i + 1 : i + NEIGHBOURS])
        level = []
        for (a, b), n in sorted(pairs.items(), key=lambda x: (-x[1], x[0])):
            if n < 2:
                break
            if len(both := holders[a] & holders[b]) < 2:
                continue
            for q in both:
                left_over[q] -= {a, b}
                left_over[q].add(nodes + len(level))
            holders[a] -= both
            holders[b] -= both
            level.append((a, b))
        if not level:
            break
        nodes += len(level)
        levels.append(tuple(np.array(side) for side in zip(*level, strict=True)))
    sizes = [len(parts) for parts in left_over]
    parts = np.array([p for parts in left_over for p in sorted(parts)], np.int64)
    return SharingPlan(list(queries), terms, levels, parts, np.cumsum([0, *sizes[:-1]]))


def add_up(plan: SharingPlan, by_term: np.ndarray) -> np.ndarray:
    """Scores of every query (rows) for every document (columns), from those of the terms."""
    sums, done = np.empty((plan.nodes, by_term.shape[1]), np.int64), len(plan.terms)
    sums[:done] = by_term
    for left, right in plan.levels:
        np.add(sums[left], sums[right], out=sums[done : done + len(left)])
        done += len(left)
    return np.add.reduceat(sums[plan.parts], plan.starts, axis=0)


class Best:
    """The highest scores of each query so far; equal scores go by ascending doc_id."""

    def __init__(self, queries: int, limit: int) -> None:
        self.limit, self.least = limit, np.ones(queries, np.int64)
        self.rows = np.empty((3, 0), np.int64)

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        query, document = np.nonzero(scores >= self.least[:, None])
        rows = np.concatenate([self.rows, [query, doc_ids[document], scores[query, document]]], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        first = np.searchsorted(rows[0], np.arange(len(self.least) + 1))
        self.rows = rows[:, np.arange(rows.shape[1]) - first[rows[0]] < self.limit]
        full = np.flatnonzero(np.diff(first) >= self.limit)
        self.least[full] = rows[2, first[full] + self.limit - 1]


def _query_blocks(queries: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The terms of each query, a bounded block of queries at a time."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = queries.where("item_id IS NOT NULL").select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM_PATTERN), F.lit(0))).alias("term"))
    terms = keep(terms.distinct(), "query-terms")
    blocks = math.ceil(terms.count() / BLOCK_TERMS)
    for block in range(blocks):
        found = defaultdict(set)
        for row in terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            found[row["item_id"]].add(row["term"].encode("utf-8"))
        if found:
            yield dict(sorted(found.items()))


def _postings(documents: DataFrame, plan: SharingPlan) -> DataFrame:
    """doc_id, its number of terms, and which of the plan's terms it holds how often."""
    number = {t: i for i, t in enumerate(plan.terms)}

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sizes, terms, times = [], [], []
            for text in part.text:
                words = terms_of(text)
                held = {number[t]: n for t, n in Counter(words).items() if t in number}
                sizes.append(len(words))
                terms.append(np.fromiter(held, np.int32, len(held)))
                times.append(np.fromiter(held.values(), np.int64, len(held)))
            yield pd.DataFrame({"doc_id": part.doc_id, "size": sizes, "terms": terms, "times": times})

    return documents.mapInPandas(count, "doc_id long, size long, terms array<int>, times array<long>").where("size > 0")


def _rank_block(documents: DataFrame, queries: dict[int, set[bytes]], limit: int) -> DataFrame:
    plan = plan_sharing(queries)
    postings = keep(_postings(documents, plan), "postings")
    texts, length = postings.agg(F.count("*"), F.sum("size")).first()
    found = {r["term"]: r["count"] for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * found.get(i, 0) + 1))) for i in range(len(plan.terms))])
    step = max(1, SUMS // (plan.nodes + len(plan.parts)))

    def best(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = Best(len(plan.queries), limit)
        for part in parts:
            for at in range(0, len(part), step):
                some = part.iloc[at : at + step]
                held = some.terms.map(len).to_numpy()
                if not held.any():
                    continue
                column = np.repeat(np.arange(len(some)), held)
                term, times = np.concatenate(some.terms.tolist()), np.concatenate(some.times.tolist())
                norm = 50 + 50 * some["size"].to_numpy() * texts // length
                by_term = np.zeros((len(plan.terms), len(some)), np.int64)
                by_term[term, column] = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm[column]))
                top.add(add_up(plan, by_term), some.doc_id.to_numpy())
        query, doc_id, score = top.rows
        yield pd.DataFrame({"item_id": np.array(plan.queries)[query], "doc_id": doc_id, "score": score})

    return postings.mapInPandas(best, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` documents that match each query best, by a score of BM25's form in whole numbers.

    ``documents`` has doc_id and text, ``queries`` item_id and text; other
    columns are ignored. Returns item_id, rank (from 1), doc_id and score, for
    scores above 0. Equal scores are ranked by ascending doc_id. Rows without
    an id take no part. A null or empty document matches nothing and doesn't
    count as one; a query without terms has no rows. Rows of ``documents``
    that share an id are ranked each by itself, rows of ``queries`` that share
    one are a single query with the terms of all. Empty tables give an empty
    result.

    The queries' shared term sets are mined first. A pass over the texts then
    counts the terms that any query has, and a second one adds up their
    scores along the sharing plan, keeping the best few documents of each query
    in each task. The texts are read once for each block of queries.
    """
    documents, found = texts_by_id(documents), None
    for block in _query_blocks(queries):
        ranked = _rank_block(documents, block, limit)
        found = ranked if found is None else found.union(ranked)
    if found is None:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = (F.col("score").desc(), F.col("doc_id"))
    some = found.withColumn("merge", F.spark_partition_id() % MERGES)
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "merge").orderBy(*order))).where(F.col("rank") <= limit)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= limit).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item, which may have leaked it."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

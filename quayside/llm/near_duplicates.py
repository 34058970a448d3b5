"""Groups of near-duplicate documents, found by tensored MinHash banding and confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.tables import keep, keep_all, texts_by_id
from quayside.llm.words import mix, shingle_hashes, word_hashes
from quayside.sources.tables import read_table

#: Documents are linked from this Jaccard similarity on, in hundredths.
PERCENT = 80
#: Two collections of so many keys, of so many minima each. Every pair of keys, one from either
#: collection, makes a table: 100 tables of six minima cost 60 minhashes instead of 600. Documents
#: of similarity 0.8 share a table with a chance of 0.9985, those of 0.85 with one of 0.9998.
COLLECTION, MINIMA = 10, 3
#: Documents of a large bucket are compared in chunks of about this many.
CHUNK = 512
#: Buckets of up to so many documents are compared many at a time.
SMALL = 16
_SHINGLES_AT_ONCE = 4096


def _signer(words: int):
    multipliers = mix(np.arange(1, 2 * COLLECTION * MINIMA + 1, dtype=np.uint64))[:, None] | np.uint64(1)

    def sign(text: str | None) -> tuple[int, int, int, list[int]]:
        """Set size, two hashes of the whole set, and the keys of both collections."""
        found = shingle_hashes(word_hashes(text), words)
        if not len(found):
            return 0, 0, 0, []
        least = np.full(len(multipliers), 2**64 - 1, np.uint64)
        for i in range(0, len(found), _SHINGLES_AT_ONCE):
            np.minimum(least, (found[i : i + _SHINGLES_AT_ONCE] * multipliers).min(axis=1), out=least)
        least = least.reshape(-1, MINIMA)
        keys = np.arange(1, len(least) + 1, dtype=np.uint64)
        for i in range(MINIMA):
            keys = mix(keys ^ least[:, i])
        whole = np.array([np.sum(mix(found)), np.sum(mix(found ^ np.uint64(2**63 + 1)))]).astype(np.int64)
        return len(found), int(whole[0]), int(whole[1]), keys.astype(np.int64)

    return sign


def sign_documents(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, two hashes that identify the shingle set, and its keys."""

    def signed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sign = _signer(words)
        for part in parts:
            rows = pd.DataFrame([sign(x) for x in part.text], columns=["n_shingles", "h1", "h2", "keys"])
            yield rows.assign(doc_id=part.doc_id.to_numpy())

    columns = "n_shingles long, h1 long, h2 long, keys array<long>, doc_id long"
    return documents.select("doc_id", "text").mapInPandas(signed, columns)


def shingle_sets(documents: DataFrame, words: int) -> DataFrame:
    """doc_id and the distinct shingles of the whole text, as hashes."""

    def sets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [shingle_hashes(word_hashes(x), words).astype(np.int64) for x in part.text]
            yield pd.DataFrame({"doc_id": part.doc_id, "shingles": found})

    return documents.select("doc_id", "text").mapInPandas(sets, "doc_id long, shingles array<long>")


def _tables(classes: DataFrame) -> DataFrame:
    """One row for each class and table: key and doc_id."""
    half = lambda first: F.posexplode(F.slice("keys", first, COLLECTION))
    rows = classes.select("doc_id", "keys", half(1).alias("i", "a")).select("doc_id", "i", "a", half(COLLECTION + 1).alias("j", "b"))
    return rows.select(F.xxhash64("i", "j", "a", "b").alias("key"), "doc_id")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of pairs (a, b), those whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b")


def _spanning(rows: np.ndarray, columns: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Of links between ``n`` members, fewer than ``n`` that join the same ones."""
    near = np.zeros((n, n), bool)
    near[rows, columns] = near[columns, rows] = True
    left, found = near.any(axis=1), []
    while left.any():
        todo = [int(left.argmax())]
        left[todo] = False
        while todo:
            i = todo.pop()
            met = np.flatnonzero(near[i] & left).tolist()
            left[met] = False
            found += [(i, j) for j in met]
            todo += met
    return found


def _links_between(ids: np.ndarray, groups: np.ndarray, sets: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all similar documents of different components, by exact intersections of all their shingles."""
    names, members = np.unique(groups, return_counts=True)
    outside = np.flatnonzero(groups != names[members.argmax()])
    if not len(outside):
        return []
    sizes = np.array([len(x) for x in sets])
    shingles, column = np.unique(np.concatenate(list(sets)), return_inverse=True)
    row = np.repeat(np.arange(len(ids)), sizes)
    shared = np.zeros((len(outside), len(ids)), np.float32)
    for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
        width = min(_SHINGLES_AT_ONCE, len(shingles) - start)
        inside = (column >= start) & (column < start + width)
        table = np.zeros((len(ids), width), np.float32)
        table[row[inside], column[inside] - start] = 1
        shared += table[outside] @ table.T
    linked = 100 * shared >= percent * (sizes[outside][:, None] + sizes - shared)
    linked &= groups[outside][:, None] != groups
    rows, columns = np.nonzero(linked)
    return [(int(ids[i]), int(ids[j])) for i, j in _spanning(outside[rows], columns, len(ids))]


def _links_in_buckets(buckets: np.ndarray, ids: np.ndarray, groups: np.ndarray, sets: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Such links within each of many small buckets, whose numbers are in ``buckets``: shared shingles are counted pair by pair."""
    sizes = np.array([len(x) for x in sets])
    row = np.repeat(np.arange(len(ids)), sizes)
    # Each bucket has shingles of its own, so that no pair spans two of them.
    shingles = np.concatenate(list(sets)).astype(np.uint64) ^ mix(buckets.astype(np.uint64) + np.uint64(1))[row]
    order = np.argsort(shingles)
    shingles, row = shingles[order], row[order]
    pairs, at, step = [], np.arange(len(row)), 0
    while len(at):
        step += 1
        at = at[: np.searchsorted(at, len(row) - step)]
        at = at[shingles[at] == shingles[at + step]]
        a, b = row[at], row[at + step]
        apart = groups[a] != groups[b]
        pairs.append((np.minimum(a, b) * len(ids) + np.maximum(a, b))[apart])
    pairs, shared = np.unique(np.concatenate(pairs), return_counts=True)
    a, b = np.divmod(pairs, len(ids))
    linked = 100 * shared >= percent * (sizes[a] + sizes[b] - shared)
    members, ends = np.unique(np.concatenate([a[linked], b[linked]]), return_inverse=True)
    a, b = np.split(ends, 2)
    return [(int(ids[members[i]]), int(ids[members[j]])) for i, j in _spanning(a, b, len(members))]


def _rest_of_buckets(
    classes: DataFrame, open_ids: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, parts: int
) -> list[DataFrame]:
    """Links that the comparison with each bucket's first document can't show.

    ``open_ids`` are the documents of buckets that still hold several
    components. They meet again by the keys of one collection, in chunks, and
    each pair of chunks is compared in one go, whatever the size of the bucket.
    Buckets of a single chunk share tasks' calls, about a chunk's rows in each.
    Only links between different components leave the task. A set travels to
    each of its buckets, so the comparisons come in ``parts`` tables, to be
    computed one after the other.
    """
    members = (
        classes.join(open_ids, "doc_id")
        .join(groups, "doc_id", "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("component"), F.posexplode(F.slice("keys", 1, COLLECTION)).alias("i", "a"))
        .select("doc_id", "component", F.xxhash64("i", "a").alias("key"))
    )
    members = keep(members, "near-open")
    buckets = members.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
    parcels = (buckets.agg(F.sum("n")).first()[0] or 0) // CHUNK + 1
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    mine = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")
    spread = members.join(buckets.select("key", chunks.alias("chunks")), "key").withColumn("mine", mine)
    # Chunk c goes to every pair of chunks that has it.
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    parcel = F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("key"), F.lit(parcels))).otherwise(F.col("key")).alias("parcel")
    paired = spread.select("doc_id", "component", "key", parcel, "mine", other).select(
        "doc_id", "component", "key", "parcel", F.least("mine", "other").alias("c"), F.greatest("mine", "other").alias("d")
    )

    def links(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        ids, groups, shingles = (rows[c].to_numpy() for c in ("doc_id", "component", "shingles"))
        ends = np.concatenate([[0], np.flatnonzero(np.diff(rows.key)) + 1, [len(rows)]])
        sizes = np.diff(ends)
        buckets, small = np.repeat(np.arange(len(sizes)), sizes), np.repeat(sizes <= SMALL, sizes)
        found = _links_in_buckets(buckets[small], ids[small], groups[small], shingles[small], percent) if small.any() else []
        for a, b in zip(ends[:-1][sizes > SMALL], ends[1:][sizes > SMALL], strict=True):
            found += _links_between(ids[a:b], groups[a:b], shingles[a:b], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    def compared(part: int) -> DataFrame:
        own = paired.where(F.pmod(F.xxhash64("parcel", "c", "d"), F.lit(parts)) == part) if parts > 1 else paired
        return own.join(sets, "doc_id").groupBy("parcel", "c", "d").applyInPandas(links, "a long, b long").distinct()

    return [compared(part) for part in range(parts)]


def link_classes(
    classes: DataFrame, tables: DataFrame, sets_of: Callable[[DataFrame], Iterable[DataFrame]], percent: int = PERCENT, parts: int = 1
) -> DataFrame:
    """Links (a, b) that join all similar ``classes`` which share a bucket, directly or through others.

    Not every link is between similar ones: members of a group may be linked with its smallest one instead.

    ``classes`` has doc_id and keys, ``tables`` a row (key, doc_id) for each
    bucket of each. ``sets_of`` takes a table of doc_id and returns the
    distinct shingles of each as doc_id and shingles, in one table or several
    that are computed one after the other.

    First, each class is compared with its buckets' first one, which settles
    groups of any size without listing their pairs. Then buckets whose classes
    are not all in one group are gone through, in so many ``parts``: more of
    them take less disk at a time, but more tasks.
    """
    buckets = tables.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    # Few buckets hold several classes. Kept first, their shuffle is gone before the next, or they are small enough to need none.
    buckets = keep(buckets.select("key", "first"), "near-buckets")
    pairs = keep(tables.join(buckets, "key").groupBy("doc_id", "first").agg(F.lit(1).alias("met")), "near-candidates")
    # A bucket's first class is in it too, so this also names every class that met another.
    met = pairs.select("doc_id").union(pairs.select("first")).distinct()
    sets = keep_all(sets_of(met), "near-sets")
    stars = pairs.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    links = keep(_confirmed(stars, sets, percent), "near-links")

    groups = keep(connected_components(links).withColumnRenamed("node", "doc_id"), "near-groups")
    names = stars
    for end in ("a", "b"):
        label = groups.select(F.col("doc_id").alias(end), F.col("component").alias(f"group_{end}"))
        names = names.join(label, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    apart = names.where("group_a <> group_b")
    open_first = apart.select(F.col("a").alias("first")).distinct()
    open_ids = pairs.join(open_first, "first").select("doc_id").union(open_first).distinct()
    # The groups found so far stand for their links, so that they need not be put together again.
    found = groups.select(F.col("doc_id").alias("a"), F.col("component").alias("b"))
    for more in _rest_of_buckets(classes, open_ids, groups, sets, percent, parts):
        found = found.union(keep(more, "near-more-links"))
    return found


def group_near_duplicates(documents: DataFrame, words: int = 5, percent: int = PERCENT) -> DataFrame:
    """Group the documents whose texts are near-duplicates, directly or through others.

    ``documents`` has doc_id and text; other columns are ignored. A document's
    set has its distinct runs of ``words`` words, A-Z in lower case; a shorter
    text is one run. Two documents are linked if their sets' Jaccard similarity
    is at least ``percent`` hundredths. Returns doc_id, n_shingles,
    component_id (the smallest doc_id that links lead to) and kept (whether
    that is the document itself), one row for each row of ``documents`` that has
    a doc_id.

    A null, empty or blank text has no set and is linked with nothing. Rows
    with equal doc_id belong to one group. An empty table gives an empty result.

    Documents with equal sets count as one throughout. The others meet in the
    buckets of many tables.
    """
    documents = texts_by_id(documents)
    signed = keep(sign_documents(documents, words), "near-signatures")
    same = signed.where("n_shingles > 0").groupBy("h1", "h2", "n_shingles")
    classes = keep(same.agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys")), "near-classes")

    # Repeated rows go before their sets are built: the join may have brought them together already, and texts take less room.
    links = link_classes(
        classes,
        _tables(classes),
        lambda met: [shingle_sets(documents.join(met, "doc_id").dropDuplicates(["doc_id"]), words)],
        percent,
    )
    final = connected_components(links).withColumnsRenamed({"node": "first"})
    members = signed.join(classes.select("h1", "h2", "n_shingles", F.col("doc_id").alias("first")), ["h1", "h2", "n_shingles"], "left")
    component = F.coalesce("component", "first", "doc_id")
    return members.join(final, "first", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by their two-word shingles."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"), words=2)

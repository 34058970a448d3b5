"""I-Match fingerprints: hashes of a text's informative terms under random lexicons."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.tables import keep, texts_by_id
from quayside.llm.words import mix, word_hashes
from quayside.sources.tables import read_table

#: Terms are counted in this many cells, so the counts have one size for any corpus.
CELLS = 1 << 16
#: A term is kept if its cell occurs in this share of all documents: an inverse document frequency from 20 to a million.
BAND = (1e-6, 0.05)
#: Shares of all terms that a random lexicon holds: a long text needs small lexicons, a short one large ones.
SHARES = tuple(2.0**-i for i in (0, 3, 5, 6, 7, 8, 9, 10)) * 12
LEXICONS = len(SHARES)
NO_TERM = "----"


def _cells_of(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(48)).astype(np.int64) % CELLS


def _count_cells(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(CELLS, np.int64)
    for part in parts:
        for text in part.text:
            counts[np.unique(_cells_of(word_hashes(text)))] += 1
    found = np.flatnonzero(counts)
    yield pd.DataFrame({"cell": found, "documents": counts[found]})


def kept_cells(documents: DataFrame, band: tuple[float, float] = BAND) -> bytes:
    """One bit for each cell of terms: whether its document frequency lies in ``band``.

    The frequencies cover all documents; a term in up to two documents always
    counts as informative. Each task counts its own documents before the
    shuffle. The result has CELLS bits for a corpus of any size.
    """
    n = documents.count()
    total = documents.select("text").mapInPandas(_count_cells, "cell long, documents long").groupBy("cell").agg(F.sum("documents").alias("df"))
    kept = total.where(((F.col("df") >= band[0] * n) & (F.col("df") <= band[1] * n)) | (F.col("df") <= 2))
    bits = np.zeros(CELLS, bool)
    bits[[row["cell"] for row in kept.select("cell").collect()]] = True
    return np.packbits(bits).tobytes()


class Fingerprinter:
    """Fingerprints texts by the terms of the kept cells."""

    def __init__(self, cells: bytes) -> None:
        self.kept = np.unpackbits(np.frombuffer(cells, np.uint8)).astype(bool)
        self.keys = mix(np.arange(1, LEXICONS + 1, dtype=np.uint64))[:, None] | np.uint64(1)
        self.most = np.array([min(int(p * 2**64), 2**64 - 1) for p in SHARES], np.uint64)[:, None]

    def __call__(self, text: str | None) -> str:
        """Four hexadecimal digits for each lexicon: a hash of the text's distinct terms in it, or dashes for none."""
        terms = np.unique(word_hashes(text))
        terms = terms[self.kept[_cells_of(terms)]]
        drawn = terms * self.keys
        lexicon, term = np.nonzero(drawn <= self.most)
        if not len(lexicon):
            return NO_TERM * LEXICONS
        # The sum of the terms' hashes depends on the set of terms alone.
        first = np.flatnonzero(np.diff(lexicon, prepend=-1))
        sums = mix(np.add.reduceat(mix(terms[term] + np.uint64(1)), first)) >> np.uint64(48)
        out = [NO_TERM] * LEXICONS
        for i, value in zip(lexicon[first].tolist(), sums.tolist(), strict=True):
            out[i] = f"{value:04x}"
        return "".join(out)


def likeness(a: str, b: str) -> float:
    """Of the lexicons that hold a term of either text, the share that finds the same terms in both."""
    pairs = [(a[i : i + 4], b[i : i + 4]) for i in range(0, len(a), 4)]
    used = [x == y for x, y in pairs if x != NO_TERM or y != NO_TERM]
    return sum(used) / len(used) if used else float(a == b)


def add_fingerprint(documents: DataFrame, cells: bytes, of: str, to: str) -> DataFrame:
    """Add the fingerprint of column ``of`` as column ``to``."""

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finger = Fingerprinter(cells)
        for part in parts:
            yield part.assign(**{to: [finger(x) for x in part[of]]})

    return documents.mapInPandas(add, T.StructType([*documents.schema.fields, T.StructField(to, T.StringType())]))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """The ``fingerprint`` of each document (doc_id, text), with terms chosen by their frequency in these documents.

    Equal texts have equal fingerprints. A null or blank text, and one whose
    terms are all outside the band, has a fingerprint of dashes. An empty table
    gives an empty result.
    """
    documents = texts_by_id(documents)
    return add_fingerprint(documents, kept_cells(documents), "text", "fingerprint")


def with_next(documents: DataFrame, range_rows: int = 2000) -> DataFrame:
    """Add ``next``, the text of each document's neighbour.

    The neighbour has the next smaller doc_id; after the last document comes
    the first. The ids are cut into ranges of about ``range_rows`` documents,
    at most 10,000 of them, so that no task orders the whole table. A range's
    last document takes the first one of the range after it. Documents of equal
    doc_id follow each other by text.
    """
    n = documents.count()
    parts = max(1, min(10_000, n // range_rows))
    inner = [i / parts for i in range(1, parts)]
    cuts = np.unique(documents.agg(F.percentile_approx("doc_id", inner, 20 * parts)).first()[0] or [] if inner else [])

    @F.pandas_udf("long")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(-np.searchsorted(cuts, ids), dtype="int64")

    ordered = Window.partitionBy("range").orderBy(F.col("doc_id").desc(), "text")
    # One row for each range: the id at its top, and the range before it (before the first: the last).
    tops = documents.groupBy(range_of("doc_id").alias("range")).agg(F.max("doc_id").alias("top"))
    before = F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(Window.partitionBy()))
    tops = keep(tops.select(before.alias("range"), F.col("top").alias("doc_id")), "next-ranges")
    heads = keep(documents.join(tops, "doc_id").groupBy("range").agg(F.min("text").alias("head")), "next-heads")
    within = documents.withColumn("range", range_of("doc_id")).withColumn("next", F.lead("text").over(ordered))
    return within.join(heads, "range").withColumn("next", F.coalesce("next", "head")).drop("range", "head")


def half_edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents, and each again with its second half taken from its neighbour.

    The last half of a text's characters is replaced by as many from the start
    of the document with the next smaller id. The likeness of the two
    fingerprints, next to that of unrelated neighbours, shows how well
    fingerprints hold under heavy edits.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cells = kept_cells(documents)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next", F.lit(1), half))
    rows = with_next(documents).select("doc_id", "text", "next", edited.alias("edited"))

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finger = Fingerprinter(cells)
        # Neighbours mostly follow each other, so a text's fingerprint is at hand from the row before.
        last, known = None, ""
        for part in parts:
            out = []
            for text, following, edit in zip(part.text, part.next, part.edited, strict=True):
                own = known if text == last else finger(text)
                last, known = following, finger(following)
                changed = finger(edit)
                out.append((own, changed, likeness(own, changed), likeness(own, known)))
            found = pd.DataFrame(out, columns=["fingerprint", "edited_fingerprint", "near_edited", "near_next"])
            yield found.assign(
                doc_id=part.doc_id.to_numpy(),
                n_chars=[len(x) for x in part.text],
                edited_sha256=[hashlib.sha256(x.encode("utf-8")).hexdigest() for x in part.edited],
            )

    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return rows.mapInPandas(compare, columns)

"""Score texts by a word n-gram model of the whole corpus, as a weighted backoff automaton."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import texts_by_id
from quayside.llm.words import mix, word_hashes
from quayside.sources.tables import read_table

#: Documents are worked on in blocks of about this many bytes of text.
BLOCK_BYTES = 8 << 20
#: What a seen word gives up for unseen ones.
DISCOUNT = 0.5
#: The weight of the shorter history, in counts, where the history has one word and two.
BACKOFF = (5.0, 2.0)
#: Runs of words have hashes of this many bits more than the size of the corpus in bytes has.
SPARE_BITS = 14

_END, _START = np.array([2], np.uint64), np.array([3], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _grams(texts: pd.Series, bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The word, the last two and the last three words at each place of the texts, and each text's number of tokens.

    A text's places are its start, its words and its end; two starts come before its first word.
    """
    parts, lengths = [], []
    for text in texts:
        found = word_hashes(text)
        parts += [_START, _START, found, _END]
        lengths.append(len(found) + 1)
    words, lengths = np.concatenate(parts), np.array(lengths)
    twos = mix(words[:-1] * _ODD + words[1:])
    threes = mix(np.concatenate([_START, twos[:-1]]) * _ODD + words[1:])
    inside = np.ones(len(twos), bool)
    inside[np.cumsum(lengths + 2)[:-1] - 1] = False
    unused = np.uint64(64 - bits)
    return [words[1:][inside], twos[inside] >> unused, threes[inside] >> unused], lengths


def _planes(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second bytes and so on, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _limits(shards: int, bits: int = 64) -> np.ndarray:
    """The first hash of every shard but the first."""
    return np.array([(i << bits) // shards for i in range(1, shards)], np.uint64)


def _count(rows: pd.DataFrame, shards: int, bits: int, key: int) -> pd.DataFrame:
    """For each length and shard: the grams of these documents and how often learned documents have them."""
    places, lengths = _grams(rows.text, bits)
    learned = np.repeat(rows.learned.to_numpy(float), lengths + 1)
    out = []
    for length, at_places in enumerate(places, 1):
        grams, where = np.unique(at_places, return_inverse=True)
        counts = np.bincount(where, learned, len(grams)).astype(np.uint32)
        cuts = np.searchsorted(grams, _limits(shards, 64 if length == 1 else bits))
        parts = zip(np.split(grams, cuts), np.split(counts, cuts), strict=True)
        out += [(length, i, key, _planes(np.diff(g, prepend=np.uint64(0))), _planes(c)) for i, (g, c) in enumerate(parts) if len(g)]
    return pd.DataFrame(out, columns=["length", "shard", "block", "grams", "counts"])


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Tell every block the counts of its grams over all blocks, in the order of their hashes."""
    grams = [np.cumsum(_numbers(x, np.uint64), dtype=np.uint64) for x in rows.grams]
    every, where = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(where, np.concatenate([_numbers(x, np.uint32) for x in rows.counts]), len(every)).astype(np.int64)
    ends = np.cumsum([len(g) for g in grams])[:-1]
    return rows[["block", "length", "shard"]].assign(totals=[_planes(totals[w]) for w in np.split(where, ends)])


def _vocabulary(documents: DataFrame, shards: int) -> tuple[int, int]:
    """Number of tokens and of distinct tokens in the learned documents."""

    def words(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, total = np.empty(0, np.uint64), 0
        for part in parts:
            tokens = np.concatenate([x for text in part.text for x in (word_hashes(text), _END)] or [found])
            found, total = np.union1d(found, tokens), total + len(tokens)
        pieces = np.split(found, np.searchsorted(found, _limits(shards)))
        rows = [(i, _planes(np.diff(p, prepend=np.uint64(0))), 0) for i, p in enumerate(pieces) if len(p)]
        yield pd.DataFrame([*rows, (0, b"", total)], columns=["shard", "grams", "tokens"])

    def distinct(rows: pd.DataFrame) -> pd.DataFrame:
        every = np.unique(np.concatenate([np.cumsum(_numbers(x, np.uint64), dtype=np.uint64) for x in rows.grams]))
        return pd.DataFrame({"tokens": [rows.tokens.sum()], "words": [len(every)]})

    found = documents.where("learned").select("text").mapInPandas(words, "shard int, grams binary, tokens long")
    row = found.groupBy("shard").applyInPandas(distinct, "tokens long, words long").agg(F.sum("tokens"), F.sum("words")).first()
    return row[0] or 0, row[1] or 0


class Automaton:
    """The part of the backoff automaton that a block of texts can reach.

    States are the histories of two words, of one and of none (the root) that
    learned texts have. A gram that they have is an arc, from the state of all
    its words but the last. A state's failure arc leads to the state without
    its first word. ``places`` has the grams of the texts and ``counts`` those
    of the distinct grams, both by length.
    """

    def __init__(self, places: list[np.ndarray], counts: list[np.ndarray], tokens: int, words: int) -> None:
        self.known = [c > 0 for c in counts]
        #: For each place, the number of its gram among the distinct ones.
        self.grams = [np.unique(p, return_inverse=True)[1].astype(np.int32) for p in places]
        weight = np.where(self.known[0], counts[0] - DISCOUNT, DISCOUNT * words) / tokens if tokens else np.ones(len(counts[0]))
        self.arcs, self.failures = [np.log10(weight)], []
        for shorter, (grams, backoff) in enumerate(zip(self.grams[1:], BACKOFF, strict=True)):
            place = np.empty(len(counts[shorter + 1]), np.int32)
            place[grams] = np.arange(len(grams), dtype=np.int32)
            seen = counts[shorter] + backoff
            # An arc's weight takes a share of the weight that the word has after the shorter history.
            weight = (counts[shorter + 1] + backoff * weight[self.grams[shorter][place]]) / seen[self.grams[shorter][place - 1]]
            self.arcs.append(np.log10(weight))
            self.failures.append(np.log10(backoff / seen))

    def steps(self, at: np.ndarray) -> np.ndarray:
        """The log10 weight of the step to each of these places.

        The state before a place is the longest known history there. Steps
        without an arc for their word take the failure arc and try again; the
        root has an arc for every word. A history that is no state costs nothing.
        """
        out, left = np.zeros(len(at)), np.arange(len(at))
        for length in (2, 1, 0):
            gram = self.grams[length][at[left]]
            found = self.known[length][gram] if length else np.ones(len(gram), bool)
            out[left[found]] += self.arcs[length][gram[found]]
            left = left[~found]
            if length:
                out[left] += self.failures[length - 1][self.grams[length - 1][at[left] - 1]]
        return out


def _traverse(rows: pd.DataFrame, answers: pd.DataFrame, bits: int, tokens: int, words: int) -> pd.DataFrame:
    """Run every text of a block through the automaton."""
    places, lengths = _grams(rows.text, bits)
    answers = answers.sort_values(["length", "shard"])
    counts = [np.concatenate([_numbers(x, np.int64) for x in answers.totals[answers.length == n]]) for n in (1, 2, 3)]
    automaton = Automaton(places, counts, tokens, words)
    at = np.delete(np.arange(len(places[0])), np.cumsum(lengths + 1) - lengths - 1)
    seen = counts[0][automaton.grams[0][at]]
    first = np.cumsum(lengths) - lengths
    add = lambda x: np.add.reduceat(x, first)
    return pd.DataFrame({
        "doc_id": rows.doc_id, "held_out": ~rows.learned, "n_tokens": lengths, "n_known": add((seen > 0).astype(np.int64)),
        "train_tokens": tokens, "base_score": add(np.log10((seen + 1) / (tokens + words + 1))), "score": add(automaton.steps(at)),
    })


def score_documents(documents: DataFrame, learned: Column) -> DataFrame:
    """The log10 probability of every text under a model of the ``learned`` ones.

    ``documents`` has doc_id and text; other columns are ignored. A text's
    tokens are its words, A-Z in lower case, and an end. The model is an
    automaton. Its state is the longest history, of up to two words, that
    learned texts have; its arcs are the words that have followed there. For
    any other word a failure arc leads to the state of the shorter history, and
    at last to the root, which has an arc for every word and one for all
    unknown words. Counts are smoothed: an arc's weight takes a share of the
    weight after the shorter history, and words seen at the root give up a
    little to unknown ones, so the weights of all that can follow a state add
    up to one. A text is read once from left to right, and its score is the sum
    of the logarithms of its steps. ``base_score`` is that of single words with
    one added to every count.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score, one row for each row of ``documents`` that has a doc_id. A null or blank text is a
    single end. With nothing to learn from, every score is 0. An empty table
    gives an empty result.

    The automaton grows with the corpus and is never in one place. Every block
    of documents sends its grams, each once, to shards that add up the counts,
    and gets back the part of the automaton that its texts use. Hashes of two
    and three words grow with the corpus too: a new one is mistaken for a known
    one less than once in 30,000 times.
    """
    documents = texts_by_id(documents)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    bits = min(64, size.bit_length() + SPARE_BITS)
    rows = documents.select(
        "doc_id", "text", learned.alias("learned"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    )
    tokens, words = _vocabulary(rows, blocks)

    def count(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return _count(part, blocks, bits, key[0])

    def traverse(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        return _traverse(part, answers, bits, tokens, words)

    counts = rows.groupBy("block").applyInPandas(count, "length int, shard int, block long, grams binary, counts binary")
    answers = counts.groupBy("length", "shard").applyInPandas(_answer, "block long, length int, shard int, totals binary")
    columns = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(traverse, columns)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model of six sevenths of them, drawn by a checksum of their ids."""
    return score_documents(read_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 != 2)

"""Encode and decode texts with a byte-level BPE, encoding passages that documents share once."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import texts_by_id
from quayside.llm.words import mix
from quayside.sources.tables import read_table

#: The tokenizer's vocabulary as ranks, the pattern that splits texts before merging, and its special token.
RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: A chunk ends where a hash of the last WINDOW bytes (a power of two) is below LIMIT: every 512 bytes on average.
WINDOW, LIMIT = 16, 2**32 // 512
#: So many of the passages that most documents share are encoded before all others and given to every task.
SHARED = 8192
#: Longer passages are left out of what is given to the tasks, which bounds its size.
SHARED_BYTES = 4096

_ODD = 0x9E3779B1
_BYTE = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _rolling(raw: np.ndarray) -> np.ndarray:
    """A hash of every WINDOW bytes in a row, from hashes of runs half as long."""
    hashes, width = _BYTE[raw], 1
    while width < WINDOW:
        hashes = hashes[:-width] * np.uint32(pow(_ODD, width, 1 << 32)) + hashes[width:]
        width *= 2
    return (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)


def cut(data: bytes) -> list[tuple[bytes, bool]]:
    """Cut a text's UTF-8 bytes into chunks and the joins between them, in order; True marks a chunk.

    Chunks end by a rolling hash of the bytes before, so equal passages give
    equal chunks wherever they are. Tokens next to such an end depend on what
    follows. They are given up on both sides, as far as the next place where
    no token can span: before a space or line break that follows a visible
    ASCII character. What lies between is a join, to be encoded anew.
    """
    raw = np.frombuffer(data, np.uint8)
    if len(raw) <= WINDOW:
        return [(data, True)] if data else []
    ends = np.flatnonzero(_rolling(raw) < LIMIT) + WINDOW
    free = np.flatnonzero(((raw[1:] == 32) | (raw[1:] == 10)) & (raw[:-1] > 32) & (raw[:-1] < 127)) + 1
    free = np.concatenate([[0], free, [len(raw)]])
    at = np.searchsorted(free, ends)
    after = free[at]
    before = np.where(after == ends, after, free[at - 1])
    pieces, start = [], 0
    for a, b in zip(before.tolist(), after.tolist(), strict=True):
        if a > start:
            pieces.append((data[start:a], True))
        if b > max(a, start):
            pieces.append((data[max(a, start) : b], False))
        start = max(start, b)
    if start < len(data):
        pieces.append((data[start:], True))
    return pieces


class Codec:
    """Encodes texts, taking the encodings of shared chunks, given as ``shared_chunks`` returns them, as they are."""

    def __init__(self, ranks: bytes, shared: Iterable[bytes] = ()) -> None:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens=SPECIAL)
        # By a chunk's text, which is what its ids decode to.
        self.shared: dict[bytes, tuple[bytes, bytes]] = {}
        for packed in shared:
            ids = zlib.decompress(packed)
            decoded = self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())
            self.shared[decoded] = ids, decoded

    def piece(self, text: bytes) -> tuple[bytes, bytes]:
        """The ids as little-endian 32-bit integers, and the text that they decode to."""
        ids = self.encoding.encode_to_numpy(text.decode("utf-8"), allowed_special="all")
        return ids.astype("<u4", copy=False).tobytes(), self.encoding.decode_bytes(ids.tolist())

    def __call__(self, text: str | None) -> tuple[bytes, bytes]:
        """As ``piece``, for a whole text. What lies between two shared chunks, joins included, is encoded in one go."""
        data, made, new = (text or "").encode("utf-8"), [], []
        for piece, is_chunk in cut(data) if self.shared else [(data, False)]:
            if is_chunk and (found := self.shared.get(piece)):
                if new:
                    made.append(self.piece(b"".join(new)))
                    new = []
                made.append(found)
            else:
                new.append(piece)
        if new:
            made.append(self.piece(b"".join(new)))
        return b"".join(m[0] for m in made), b"".join(m[1] for m in made)


def _digest(chunk: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(chunk, digest_size=8).digest(), "little", signed=True)


def _count_chunks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents with each chunk, and the text of those that this task has met again."""
    times: Counter[int] = Counter()
    for part in parts:
        again = {}
        for text in part.text:
            for chunk in {p for p, is_chunk in cut((text or "").encode("utf-8")) if is_chunk and len(p) <= SHARED_BYTES}:
                key = _digest(chunk)
                times[key] += 1
                if times[key] == 2:
                    again[key] = chunk
        yield pd.DataFrame({"chunk": list(again), "documents": 0, "text": list(again.values())})
    yield pd.DataFrame({"chunk": list(times), "documents": list(times.values()), "text": None})


def shared_chunks(documents: DataFrame, ranks: bytes, number: int = SHARED) -> list[bytes]:
    """Compressed ids of the chunks whose repetition over all documents is longest, each encoded once.

    They pass through Spark's driver, so the texts stay behind: tasks get them back by decoding.
    A chunk that is in more documents than there are tasks comes twice to one
    of them, which then sends its text along.
    """

    def encoded(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks)
        for part in parts:
            yield pd.DataFrame({"ids": [zlib.compress(codec.piece(bytes(x))[0]) for x in part.text]})

    counts = documents.select("text").mapInPandas(_count_chunks, "chunk long, documents long, text binary").groupBy("chunk")
    repeated = counts.agg(F.sum("documents").alias("n"), F.max("text").alias("text")).where("text IS NOT NULL")
    best = repeated.orderBy(((F.col("n") - 1) * F.length("text")).desc(), "chunk").limit(number).select("text")
    return [bytes(r["ids"]) for r in best.mapInPandas(encoded, "ids binary").collect()]


def read_ranks(folder: str | None = None) -> bytes:
    """The tokenizer's rank file, from ``folder`` or the one that TOKENIZER_DIR names, read where the job starts."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def encode_documents(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every text and decode it again.

    ``documents`` has doc_id and text; other columns are ignored. ``ranks``
    is the content of a rank file. Returns doc_id, ids (little-endian 32-bit
    integers) and decoded, one row for each row of ``documents`` that has a doc_id. The ids are
    those of encoding each whole text at once. A null text counts as an empty
    one, which has no ids. An empty table gives an empty result.

    The passages that cost most by their repetition are encoded once for all
    tasks; what is rarer is encoded where it stands.
    """
    documents = texts_by_id(documents)
    context = documents.sparkSession.sparkContext
    common = context.broadcast((ranks, shared_chunks(documents, ranks)))

    def encoded(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(*common.value)
        for part in parts:
            made = [codec(x) for x in part.text]
            yield pd.DataFrame({"doc_id": part.doc_id, "ids": [m[0] for m in made], "decoded": [m[1].decode("utf-8") for m in made]})

    return documents.mapInPandas(encoded, "doc_id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), read_ranks())
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

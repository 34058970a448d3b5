"""Score texts for toxicity with a classifier that many weak voters have taught."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import keep
from quayside.sources.tables import read_table

#: At most this many labelled documents are learned from, drawn by a hash of their ids.
LABELLED = 20_000
VOTERS = 512
#: A term votes only if this many labelled toxic documents have it.
LEAST_TOXIC = 3
#: and if it is this many times as frequent in them as in clean ones (a natural logarithm).
LEAST_ODDS = 3.0
#: Besides whole words, the beginnings of words of these lengths vote.
BEGINNINGS = (4, 5, 6)
_WORD = re.compile(r"[^\W\d_]+")
_CACHED_WORDS = 200_000


def terms_of(word: str) -> list[str]:
    """The word (for the lexicon voters) and its beginnings, marked by a star (for the pattern voters)."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)]


def _count_terms(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    toxic, clean = Counter(), Counter()
    for part in parts:
        for text, label in zip(part.text, part.toxic, strict=True):
            terms = {t for word in set(_WORD.findall((text or "").lower())) for t in terms_of(word)}
            (toxic if label else clean).update(terms)
    if toxic:
        yield pd.DataFrame({"term": list(toxic), "toxic": list(toxic.values()), "clean": 0})
    if clean:
        yield pd.DataFrame({"term": list(clean), "toxic": 0, "clean": list(clean.values())})


def mine_voters(labelled: DataFrame, number: int = VOTERS) -> list[str]:
    """The terms that speak most for a toxic text, from labelled documents (text, toxic)."""
    counts = labelled.mapInPandas(_count_terms, "term string, toxic long, clean long").groupBy("term")
    sizes = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    ratio = (sizes.get(0, 0) + 1) / (sizes.get(1, 0) + 1)
    odds = F.log((F.col("toxic") + 0.5) * ratio / (F.col("clean") + 0.5))
    best = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= LEAST_TOXIC)
    ranked = best.withColumn("gain", odds * F.col("toxic")).where(odds > LEAST_ODDS).orderBy(F.col("gain").desc(), "term").limit(number)
    return [row["term"] for row in ranked.select("term").collect()]


class Votes:
    """Finds the voters that a text sets off."""

    def __init__(self, voters: list[str]) -> None:
        self.number = {term: i for i, term in enumerate(voters)}
        self.known: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str | None) -> list[int]:
        found: set[int] = set()
        for word in set(_WORD.findall((text or "").lower())):
            if (voters := self.known.get(word)) is None:
                if len(self.known) >= _CACHED_WORDS:
                    self.known.clear()
                voters = self.known[word] = tuple(self.number[t] for t in terms_of(word) if t in self.number)
            found.update(voters)
        return sorted(found)


def label_model(votes: np.ndarray, labels: np.ndarray, times: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Each document's probability of being toxic, from how its voters agree.

    Documents with equal votes and labels share a row, which counts ``times``.

    The model has a hidden true label. Given that label, every voter speaks up
    at a rate of its own, which tells how accurate it is; a silent voter
    abstains. The human label is one more voter, which always votes and is
    taken to err in at most a tenth of the toxic and a twentieth of the clean texts. Voters that speak up together more often than the true label explains
    (a word and its beginning, say) share their weight, in proportion to their
    correlation within a class. Rates, correlations and true labels are
    estimated in turn until they settle.
    """
    fired, human = votes.astype(float), labels.astype(float)
    belief = np.where(labels == 1, 0.95, 0.05)
    for _ in range(rounds):
        weights = np.column_stack([1 - belief, belief]) * times[:, None]
        sizes = weights.sum(axis=0)
        rates = (weights.T @ fired + 0.5) / (sizes[:, None] + 1)
        says_toxic = np.clip((weights.T @ human + 0.5) / (sizes + 1), [0.001, 0.9], [0.05, 0.999])
        together = np.zeros((fired.shape[1],) * 2)
        for c in (0, 1):
            off = (fired - rates[c]) * np.sqrt(weights[:, c : c + 1])
            spread = np.sqrt((off**2).sum(axis=0)) + 1e-9
            together += off.T @ off / np.outer(spread, spread) * (sizes[c] / sizes.sum())
        share = 1 / np.clip(np.where(together > 0.1, together, 0).sum(axis=0), 1, None)
        odds = np.log(sizes[1] / sizes[0]) + fired @ (share * np.log(rates[1] / rates[0]))
        odds += np.where(human == 1, np.log(says_toxic[1] / says_toxic[0]), np.log((1 - says_toxic[1]) / (1 - says_toxic[0])))
        new = np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-6, 1 - 1e-6)
        settled, belief = np.abs(new - belief).max() < 1e-3, new
        if settled:
            break
    return belief


def fit_linear(votes: np.ndarray, belief: np.ndarray, times: np.ndarray, penalty: float = 0.05, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on the votes (the last one is the constant), fitted to probabilities by Newton's method."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(float)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (times * (p * (1 - p) + 1e-6))[:, None]).T @ x + np.diag(ridge), x.T @ (times * (belief - p)) - ridge * w)
        w += step * min(1, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w


@dataclass
class ToxicityModel:
    voters: list[str] = field(default_factory=list)
    weights: list[float] = field(default_factory=lambda: [-5.0])


def learn_toxicity(documents: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> ToxicityModel:
    """Learn from the documents (doc_id, text) that ``labels`` (doc_id, toxic) marks with 0 or 1.

    At most ``labelled`` of the labels are used. Null labels are left out.
    Without any toxic one the model calls every text clean.
    """
    drawn = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(labelled)
    # The sample's size is bounded, so it can go to the documents.
    rows = keep(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic"), "toxicity-sample")
    voters = mine_voters(rows)
    if not voters:
        return ToxicityModel()

    def vote(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        votes = Votes(voters)
        for part in parts:
            yield pd.DataFrame({"votes": [votes(x) for x in part.text], "toxic": part.toxic})

    # Most texts set off the same few voters or none.
    cast = rows.mapInPandas(vote, "votes array<int>, toxic int").groupBy("votes", "toxic").count().orderBy("votes", "toxic").collect()
    table = np.zeros((len(cast), len(voters)), np.float32)
    for i, row in enumerate(cast):
        table[i, row["votes"]] = 1
    times = np.array([row["count"] for row in cast], float)
    belief = label_model(table, np.array([row["toxic"] for row in cast]), times)
    return ToxicityModel(voters, fit_linear(table, belief, times).tolist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The model's probability that a text is toxic; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        votes, weights = Votes(model.voters), np.array(model.weights)
        for part in parts:
            yield pd.Series([1 / (1 + np.exp(-weights[-1] - weights[votes(x)].sum())) for x in part], dtype=float)

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, having learned from four fifths of the labels."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = learn_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

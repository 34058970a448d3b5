"""Find credentials in texts: by plain patterns, and by formats learned from what the patterns found."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import keep, texts_by_id
from quayside.sources.tables import read_table

#: Kinds of credentials in the order in which equal starts are listed: pattern, the group that holds the credential, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: What a learned format may be found in: long enough to tell a format from chance, without the full stop of a sentence.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{11,}[A-Za-z0-9+/_=]")
#: The name of credentials that only their format gives away.
FORMAT = "format"
#: Each format is learned from at most so many different strings of at most so many characters.
LEARNED, LEARNED_LENGTH = 3000, 200
#: A string is a credential if its format makes it this much likelier than ordinary text does (a natural logarithm).
LEAST_ODDS = 15.0
#: Ordinary text is this likely to stand in capitals (a natural logarithm).
SHOUTED = -5.0
_CACHED_SCORES = 100_000
_END = ""


def _symbol(character: str) -> str:
    """Characters of one kind count as one symbol, except punctuation."""
    if character.isdigit():
        return "0"
    if character.isalpha():
        return ("a" if character in "abcdef" else "z") if character.islower() else ("A" if character in "ABCDEF" else "Z")
    return character


@dataclass
class Automaton:
    """States with the number of times that each symbol left them, and where it led. The first state is the start."""

    counts: list[dict[str, int]] = field(default_factory=lambda: [{}])
    moves: list[dict[str, int]] = field(default_factory=lambda: [{}])

    def log_probability(self, text: str) -> float:
        """How likely the format gives this very sequence of symbols. Unseen symbols are unlikely, not impossible.

        What was seen once counts as unseen, or a single example would vouch for itself.
        """
        state, total = 0, 0.0
        for symbol in (*map(_symbol, text), _END):
            counts = self.counts[state]
            total += math.log((max(counts.get(symbol, 0) - 1, 0) + 0.05) / (sum(counts.values()) + 0.6))
            state = self.moves[state].get(symbol, state)
        return total


def _prefix_tree(texts: Mapping[str, int]) -> Automaton:
    tree = Automaton()
    for text, times in texts.items():
        state = 0
        for symbol in (*map(_symbol, text), _END):
            tree.counts[state][symbol] = tree.counts[state].get(symbol, 0) + times
            if symbol != _END:
                if symbol not in tree.moves[state]:
                    tree.moves[state][symbol] = len(tree.counts)
                    tree.counts.append({})
                    tree.moves.append({})
                state = tree.moves[state][symbol]
    return tree


def _fit(counts: Iterable[int]) -> float:
    """The highest log-likelihood that any choice of probabilities gives to what left a state."""
    counts = list(counts)
    total = sum(counts)
    return sum(n * math.log(n / total) for n in counts if n)


def _loss(tree: Automaton, settled: int, state: int, price: float) -> float:
    """By how much merging two states, and those that follow them, worsens the fit.

    They are incompatible, and the loss endless, if any one pair of them loses
    more than the ``price`` of the state and the numbers that merging it saves.
    """
    open_pairs, total = [(settled, state)], 0.0
    while open_pairs:
        a, b = open_pairs.pop()
        left, right = tree.counts[a], tree.counts[b]
        both = {s: left.get(s, 0) + right.get(s, 0) for s in left.keys() | right.keys()}
        loss = _fit(left.values()) + _fit(right.values()) - _fit(both.values())
        if loss > price * (1 + len(left) + len(right) - len(both)):
            return math.inf
        total += loss
        open_pairs += [(tree.moves[a][s], after) for s, after in tree.moves[b].items() if s in tree.moves[a]]
    return total


def _fold(tree: Automaton, into: int, state: int) -> None:
    """Add the counts of a state, and of the tree below it, to another state and those that follow it."""
    open_pairs = [(into, state)]
    while open_pairs:
        into, state = open_pairs.pop()
        for symbol, n in tree.counts[state].items():
            tree.counts[into][symbol] = tree.counts[into].get(symbol, 0) + n
        for symbol, after in tree.moves[state].items():
            if symbol in tree.moves[into]:
                open_pairs.append((tree.moves[into][symbol], after))
            else:
                tree.moves[into][symbol] = after


def learn_format(texts: Mapping[str, int]) -> Automaton:
    """Infer a probabilistic automaton from examples and how often each occurs.

    The examples form a tree of prefixes. From its root on, each state is
    merged into the settled one whose strings go on most alike. If none is
    compatible, it is settled itself. The price of a number is that of the
    Bayesian information criterion.
    """
    tree = _prefix_tree(texts)
    price = 0.5 * math.log(sum(tree.counts[0].values()) + 1)
    settled, waiting = [0], [(0, s) for s in sorted(tree.moves[0])]
    while waiting:
        parent, symbol = waiting.pop(0)
        state = tree.moves[parent][symbol]
        if state in settled:
            continue
        loss, same = min((_loss(tree, s, state, price), s) for s in settled)
        if loss == math.inf:
            settled.append(state)
            waiting += [(state, s) for s in sorted(tree.moves[state])]
            continue
        tree.moves[parent][symbol] = same
        _fold(tree, same, state)
        waiting += [(s, x) for s in settled for x in sorted(tree.moves[s]) if tree.moves[s][x] not in settled and (s, x) not in waiting]
    place = {s: i for i, s in enumerate(settled)}
    return Automaton([tree.counts[s] for s in settled], [{x: place[t] for x, t in tree.moves[s].items()} for s in settled])


def pattern_spans(text: str) -> tuple[list[tuple[int, int, str, str]], list[re.Match]]:
    """What the plain patterns match, and the candidates that no pattern has matched any part of.

    Matches are (start, end, kind, credential), ordered by start and kind.
    """
    candidates, found = list(CANDIDATE.finditer(text)), []
    lower = text.lower()
    worth_it = {
        "assign": any(name in lower for name in ("passw", "secret", "token", "api")),
        "access": "AKIA" in text,
        "hex": any(m.end() - m.start() >= PATTERNS["hex"][2] for m in candidates),
    }
    for kind, (pattern, group, least) in PATTERNS.items():
        if worth_it[kind]:
            found += [(m.start(), m.end(), kind, m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    found.sort(key=lambda x: x[0])
    return found, [m for m in candidates if not any(start < m.end() and m.start() < end for start, end, *_ in found)]


def _examples(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        found: Counter[tuple[str, str]] = Counter()
        for text in part.text:
            spans, others = pattern_spans(text or "")
            found.update({(kind, word) for *_, kind, word in spans} | {(FORMAT, m[0]) for m in others})
        rows = [(kind, word, n) for (kind, word), n in found.items() if len(word) <= LEARNED_LENGTH]
        yield pd.DataFrame(rows, columns=["kind", "word", "documents"])


def learn_formats(documents: DataFrame) -> dict[str, Automaton]:
    """One automaton for each kind of credential that the patterns find, and one for other long strings (``FORMAT``).

    Each is learned from at most ``LEARNED`` different strings, drawn by a
    hash. Ordinary strings weigh as many times as there are documents with
    them, credentials once, as copies tell nothing new about their format.
    """
    counts = documents.mapInPandas(_examples, "kind string, word string, documents long").groupBy("kind", "word")
    examples = keep(counts.agg(F.sum("documents").alias("documents")), "credential-examples")
    found = {}
    for kind in (*PATTERNS, FORMAT):
        drawn = examples.where(F.col("kind") == kind).orderBy(F.xxhash64("word"), "word").limit(LEARNED)
        if rows := drawn.collect():
            found[kind] = learn_format({r["word"]: r["documents"] if kind == FORMAT else 1 for r in rows})
    return found


class FormatScore:
    """By how much some credential's format makes a string likelier than ordinary text does."""

    def __init__(self, formats: dict[str, Automaton]) -> None:
        self.ordinary = formats.get(FORMAT, Automaton())
        self.formats = [(a, set().union(*a.counts)) for kind, a in formats.items() if kind != FORMAT]
        self.known: dict[str, float] = {}

    def __call__(self, word: str) -> float:
        if (score := self.known.get(word)) is None:
            if len(self.known) >= _CACHED_SCORES:
                self.known.clear()
            # A format has only the kinds of characters that its examples have.
            able = [a for a, symbols in self.formats if symbols.issuperset(map(_symbol, word))]
            best = max((a.log_probability(word) for a in able), default=-math.inf)
            shouted = self.ordinary.log_probability(word.lower()) + SHOUTED if word.isupper() else -math.inf
            score = self.known[word] = best - max(self.ordinary.log_probability(word), shouted)
        return score


def find_credentials(documents: DataFrame, formats: dict[str, Automaton]) -> DataFrame:
    """Find credentials in each text, by pattern and by format.

    ``documents`` has doc_id and text; other columns are ignored. ``formats``
    come from ``learn_formats``. Returns doc_id and spans (kind, start, end),
    one row for each row that has a doc_id. Positions count characters from 0,
    the end is exclusive. Spans are ordered by start, equal starts in the
    order of ``PATTERNS``, learned formats last. Spans of different patterns may
    overlap; a format is only looked for where no pattern has matched. A null
    or empty text has no spans, repeated rows have equal ones, and an empty
    table gives an empty result.
    """

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = FormatScore(formats)
        for part in parts:
            found = []
            for text in part.text:
                spans, others = pattern_spans(text or "")
                spans += [(m.start(), m.end(), FORMAT, m[0]) for m in others if score(m[0]) >= LEAST_ODDS]
                found.append([{"kind": kind, "start": start, "end": end} for start, end, kind, _ in sorted(spans, key=lambda x: x[0])])
            yield pd.DataFrame({"doc_id": part.doc_id, "spans": found})

    return texts_by_id(documents).mapInPandas(search, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's credentials by kind and list where they stand."""
    documents = read_table(spark, data_dir, "documents")
    found = find_credentials(documents, learn_formats(documents))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("spans", lambda s: s["kind"] != FORMAT)
    return found.select("doc_id", *map(number, PATTERNS), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

"""Ranked search, periodic runs and credentials against plain Python versions, and on odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.llm import credentials, periodic_runs, ranked_search

SCHEMA = "doc_id long, text string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def clashing(df):
    """Columns under names that the operators use themselves."""
    return df.withColumns({c: F.lit("x") for c in ("size", "terms", "times", "score", "rank", "merge", "runs", "collapsed", "spans", "item_id")})


def ranked_plainly(documents, queries, limit):
    held = [(i, Counter(TERM.findall((t or "").translate(CAPITALS)))) for i, t in documents if i is not None]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n, length, found = len(held), sum(s for *_, s in held), Counter(t for _, c, _ in held for t in c)
    out = {}
    for item, text in queries:
        scores = []
        for i, c, size in held:
            norm = 50 + (50 * size * n) // length
            terms = set(TERM.findall((text or "").translate(CAPITALS))) & set(c)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * found[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * norm)) for t in terms)
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:limit], 1)}
    return out


@pytest.mark.parametrize("block_terms", [ranked_search.BLOCK_TERMS, 20])
def test_ranked_search(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    draw = random.Random(5)
    words = ["Alpha", "beta", "İx", "é1", "γ", "d", "Ée", "zeta", "eta", "theta", "kappa9", "mu"]
    documents = [(i, " ".join(draw.choices(words, weights=range(1, 13), k=draw.randint(1, 40)))) for i in range(150)]
    documents += [(200, None), (201, ""), (202, "?! --"), (203, documents[0][1]), (None, "alpha"), (204, "beta " * 30_000)]
    queries = [(i, ", ".join(draw.sample(words, 5))) for i in range(12)] + [(20, "Alpha"), (21, None), (22, "nowhere"), (23, "beta BETA beta")]
    tables = (clashing(spark.createDataFrame(documents, SCHEMA)), spark.createDataFrame(queries, "item_id long, text string").withColumn("term", F.lit(1)))
    found = ranked_search.rank_documents(*tables, limit=7).collect()
    assert len(found) == len({(r.item_id, r["rank"]) for r in found})
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == ranked_plainly(documents, queries, 7)
    assert ranked_search.rank_documents(tables[0], tables[1].where("false")).count() == 0
    assert ranked_search.rank_documents(tables[0].where("false"), tables[1]).count() == 0


def test_shared_terms_are_added_once():
    common = {b"a", b"b", b"c", b"d"}
    plan = ranked_search.plan_sharing({i: common | {b"own%d" % i} for i in range(10)})
    # Three sums make the four common terms one node, which all queries use beside their own term.
    assert plan.nodes == len(plan.terms) + 3 and len(plan.parts) == 20


def runs_plainly(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(24, 3 * period):
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda x: (x[0], x[2]))


def repeating_text(draw):
    """Random stretches between stretches of every kind of period, some only just too short to count."""
    words = [f"w{i}" for i in range(draw.choice([1, 2, 3, 60]))]
    text = []
    for _ in range(draw.randint(0, 5)):
        text += draw.choices(words, k=draw.randint(0, 30))
        period = draw.choice([draw.randint(1, 8), draw.randint(9, 40), draw.randint(17, 120)])
        root = draw.choices(words, k=period)
        if draw.random() < 0.4:
            root = (root[:3] * period)[: period - 1] + ["w0"]
        text += (root * 8)[: int(period * draw.choice([2.9, 3, 3.01, 3.5, 7])) + draw.randint(0, 1)]
    return text


def test_periodic_runs(spark):
    draw = random.Random(3)
    texts = [repeating_text(draw) for _ in range(300)]
    rows = [(i, " \n".join(words)) for i, words in enumerate(texts)]
    odd = [(900, None), (901, ""), (902, " \t\x0b"), (903, "Same same " * 12), (904, "a " * 300_000), (905, "a " * 30), (905, "a " * 30), (None, "b " * 30)]
    found = periodic_runs.with_strongest_run(periodic_runs.periodic_runs(clashing(spark.createDataFrame(rows + odd, SCHEMA)))).collect()
    assert len(found) == 307
    by_id = {r.doc_id: r for r in found}
    for i, words in enumerate(texts):
        runs, row = runs_plainly(words), by_id[i]
        assert [tuple(r) for r in row.runs] == runs and row.n_runs == len(runs)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for at, w in enumerate(words) if at not in gone)
        assert (tuple(row.strongest) if runs else row.strongest) == min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
    assert [by_id[i].n_runs for i in range(900, 906)] == [0, 0, 0, 1, 1, 0]
    assert by_id[903].collapsed == "Same same" and by_id[904].collapsed == "a" and by_id[900].collapsed == ""


def made_up_key(draw, letters="0123456789abcdef", length=40):
    """A made-up credential for the test; it opens nothing."""
    return "".join(draw.choices(letters, k=length))


def test_credentials(spark):
    draw = random.Random(8)
    prose = ["Donaudampfschifffahrt", "responsibilities", "4929963689861572", "mail6.example.com", "2026-03-01T10.00.00", "and/or", "SHOUTED.SENTENCES"]
    filler = lambda: " ".join(draw.choices(prose, k=12))
    known = [f'{filler()} token = "{made_up_key(draw, length=draw.choice([32, 40]))}" {filler()}' for _ in range(300)]
    ordinary = ["".join(draw.choices("etaoinshrdlucmfwypvbgkjqxz", weights=range(26, 0, -1), k=draw.randint(12, 25))) for _ in range(500)]
    hidden = made_up_key(draw, length=20)
    texts = [*known, " ".join(ordinary), f"é {hidden}.", filler(), "Password: abc token=secret: abcdefgh", f"AKIA{'Q' * 16} AKIASHORT", None, "", "x" * 200_000]
    rows = clashing(spark.createDataFrame([*enumerate(texts), (None, "token: abcdefgh")], SCHEMA))
    formats = credentials.learn_formats(rows)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in credentials.find_credentials(rows, formats).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(known):
        start = text.index("token")
        key = text.index('"') + 1
        assert found[i] == [("assign", start, text.index('"', key)), ("hex", key, text.index('"', key))]
    rest = [found[i] for i in range(len(known), len(texts))]
    assert rest[0] == rest[2] == rest[5] == rest[6] == rest[7] == []
    assert rest[1] == [("format", 2, 22)]
    # A failed match uses up its text: "Password: abc" is too short. "token=secret" is a match, so "secret:" isn't looked at again.
    assert rest[3] == [("assign", 14, 26)] and rest[4] == [("access", 0, 20)]
    none = rows.where("false")
    assert credentials.find_credentials(none, credentials.learn_formats(none)).count() == 0


def test_learned_format_tells_its_language():
    """Pairs of a letter and a digit: the automaton needs a start, and two states to know which comes next."""
    draw, examples = random.Random(2), Counter()
    for _ in range(800):
        text = "x1"
        while draw.random() < 0.8:
            text += draw.choice("xyz") + draw.choice("0123")
        examples[text] += 1
    learned = credentials.learn_format(examples)
    assert len(learned.counts) == 3
    assert learned.log_probability("x1y2z3x1") > learned.log_probability("xx11yy22") + 10

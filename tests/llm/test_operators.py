"""Each operator against a plain Python version, and on odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm import bpe, components, fingerprints, language_model, lines, mixing, near_duplicates, topk, toxicity, url_filter
from quayside.llm.tables import keep

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made-up words for test texts.
VOCABULARY = [f"w{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]


def text_of(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def documents(spark, texts, source="s"):
    rows = [(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long and repeated texts, null columns, repeated ids, and columns that operators use themselves."""
    long_text = text_of(1, 60_000)
    rows = [
        (0, None, None, None, None), (1, "", "en", "a", 0), (2, " \t\n", "en", "a", 3), (3, long_text, "en", "a", len(long_text)),
        (4, "Same line\nsame", "en", "b", 14), (5, "Same line\nsame", "en", "b", 14), (5, "Same line\nsame", "en", "b", 14),
        (6, "é　<|endoftext|> 🙂 x", None, None, 5), (None, "no id", "en", "a", 5),
    ]
    extra = ("size", "block", "gone", "wanted", "range", "fingerprint", "learned", "component", "spans", "start")
    return spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in extra})


def test_components(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 100), (7, 7), (200, 200)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100}


def test_stars_need_no_further_pass(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "keep", lambda df, job: written.append(job) or keep(df, job))
    edges = [(0, i) for i in range(1, 20)] + [(101, 100)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(20)} | {100: 100, 101: 100} and len(written) == 1


def test_urls(spark):
    rows = [
        (0, "https://a.example.org/es/1", None), (1, "http://x.com/de/2?q", None), (2, "http://x.com/fr/2", None), (3, None, None), (4, "no scheme", None),
        (5, "http://plain.net/1", '<link rel="canonical" href="http://x.com/de/2">'),
        (6, "http://both.net/1", '<meta http-equiv="refresh" content="0; url=http://y.com/de/3">'),
        (7, "http://z.com/fr/9", '<link href="http://both.net/1" rel="canonical">'), (8, "http://WWW.plain.net/1.html#top", None),
    ]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    verdicts = [found[i].verdict for i in range(9)]
    # 5 and its variant 8 inherit a block; 6 has a blocked and an allowed alias, and the explicit allow goes first.
    assert verdicts == ["block", "block", "allow", "allow", "allow", "block", "allow", "allow", "block"]
    assert found[0].rule == "example.org/es/" and found[4].host == "" and found[1].path == "/de/2"


def test_declared_links_are_resolved_against_their_page(spark):
    canonical = '<link rel="canonical" href="{}">'
    links = ["//x.com/de/2", "2.html", "../de/./2", "?page=2", "mailto:someone", "/fr/1?to=http://x.com/de/2"]
    urls = ["http://a.net/1", "http://x.com/de/9", "http://x.com/it/9", "http://b.net/1", "http://c.net/1", "http://d.net/1"]
    pages = spark.createDataFrame([(u, canonical.format(x)) for u, x in zip(urls, links, strict=True)], "url string, html string")
    found = {(r.a, r.b) for r in url_filter.page_links(pages).collect()}
    assert found == {("a.net/1", "x.com/de/2"), ("x.com/de/9", "x.com/de/2.html"), ("x.com/it/9", "x.com/de/2"), ("d.net/1", "d.net/fr/1")}


def test_lines_match_brute_force(spark):
    rng = random.Random(3)
    pool = [text_of(i, rng.choice([3, 9, 10, 11, 15])) for i in range(30)]
    texts = []
    for _ in range(40):
        own = []
        for line in rng.choices(pool, k=5):
            words = line.split(" ")
            if rng.random() < 0.5:
                at = rng.randrange(len(words))
                words[at : at + rng.randrange(2)] = rng.choice([[], ["new"], [rng.choice(VOCABULARY)]])
            own.append(" ".join(words))
        texts.append("\n".join(own))

    def near(a, b):
        k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        return a[k + 1 :] == b[k + 1 :] or a[k + 1 :] == b[k:] or a[k:] == b[k + 1 :]

    seen, expected = [], set()
    for i, text in enumerate(texts):
        for n, line in enumerate(text.split("\n")):
            words = line.split(" ")
            if any(words == w or (len(words) >= 10 and near(words, w)) for w in seen):
                expected.add((i, n))
            seen.append(words)
    found = {(r.doc_id, r.line_no) for r in lines.repeated_lines(documents(spark, texts)).collect()}
    assert found == expected


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = ["one", "one", "", None]
    for i in range(25):
        words = text_of(i, rng.choice([30, 80, 200])).split(" ")
        for changes in (0, 1, 3, 8):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [set(zip(w, w[1:], strict=False)) or {tuple(w)} - {()} for w in ((t or "").split() for t in texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    found = near_duplicates.group_near_duplicates(documents(spark, texts), words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)


def test_repeated_documents_are_cut_into_shingles_once(spark, monkeypatch):
    cut, seen = near_duplicates.shingle_sets, []

    def noted(docs, words):
        seen.extend(r.doc_id for r in docs.select("doc_id").collect())
        return cut(docs, words)

    monkeypatch.setattr(near_duplicates, "shingle_sets", noted)
    docs = documents(spark, [text_of(1, 200), text_of(1, 200) + " changed", text_of(2, 200)])
    found = near_duplicates.group_near_duplicates(docs.union(docs), words=2).collect()
    assert sorted(seen) == [0, 1]
    assert sorted((r.doc_id, r.component_id) for r in found) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 2), (2, 2)]


def test_small_buckets_are_compared_together_as_each_alone():
    rng = np.random.default_rng(3)
    sizes = rng.integers(2, 9, 60)
    buckets, ids = np.repeat(np.arange(60), sizes), np.arange(sizes.sum())
    groups = np.where(ids % 4 == 1, ids - 1, ids)
    sets = np.empty(len(ids), object)
    # Mostly the same shingles in all buckets, so only the bucket keeps their documents apart.
    sets[:] = [np.flatnonzero(rng.random(12) < 0.9) for _ in ids]

    def joined(links):
        edges, parent = [*links, *zip(ids.tolist(), groups.tolist(), strict=True)], {}
        for a, b in edges:
            old, new = parent.get(a, a), parent.get(b, b)
            parent = {i: new if parent.get(i, i) == old else parent.get(i, i) for i in ids.tolist()}
        return {frozenset(i for i in parent if parent[i] == name) for name in parent.values()}

    alone = [x for b in range(60) for own in [buckets == b] for x in near_duplicates._links_between(ids[own], groups[own], sets[own], 80)]
    together = near_duplicates._links_in_buckets(buckets, ids, groups, sets, 80)
    assert alone and joined(together) == joined(alone)


def test_top_k_matches_brute_force(spark):
    values = np.random.default_rng(1).integers(-9, 9, (400, 8))
    values[50:60] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, 5).collect()
    scores = values @ values.T
    for q in range(0, 400, 20):
        best = sorted((j for j in range(400) if j != q), key=lambda j, q=q: (-scores[q, j], j))[:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert own == [(i + 1, j, scores[q, j]) for i, j in enumerate(best)]


class PlainAutomaton:
    """A backoff automaton in dictionaries: a state is a history of up to two words, and is carried from word to word."""

    def __init__(self, texts):
        runs, self.starts = [WORD.findall(t.lower()) + ["</end>"] for t in texts], ("<start>", "<start>")
        self.arcs, self.totals = {}, {}
        for tokens in runs:
            state = self.starts
            for token in tokens:
                for history in (state, state[1:], ()):
                    self.arcs.setdefault(history, {}).setdefault(token, 0)
                    self.arcs[history][token] += 1
                state = (state[1], token)
        self.totals = {state: sum(arcs.values()) for state, arcs in self.arcs.items()}

    def weight(self, state, token):
        count, total = self.arcs[state].get(token, 0), self.totals[state]
        if not state:
            return (count - 0.5 if count else 0.5 * len(self.arcs[()])) / total
        backoff = {1: 5.0, 2: 2.0}[len(state)]
        return (count + backoff * self.weight(state[1:], token)) / (total + backoff)

    def score(self, text):
        state, out = self.starts, 0.0
        for token in WORD.findall(text.lower()) + ["</end>"]:
            history = state
            while history and token not in self.arcs[history]:
                out += np.log10({1: 5.0, 2: 2.0}[len(history)] / (self.totals[history] + {1: 5.0, 2: 2.0}[len(history)]))
                history = history[1:]
            out += np.log10(self.weight(history, token))
            state = (*state, token)[-2:]
            while state not in self.arcs:
                state = state[1:]
        return out


def test_language_model_follows_a_plain_automaton(spark, monkeypatch):
    # Small blocks, so that counts come from many of them.
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    rng = random.Random(3)
    texts = [" ".join(rng.choices(VOCABULARY[:12] + VOCABULARY[i % 40 : i % 40 + 2], k=i % 50)) for i in range(300)] + ["w", " ", "Zzz wAK zzz"]
    found = {r.doc_id: r for r in language_model.score_documents(documents(spark, texts), F.col("doc_id") % 3 > 0).collect()}
    plain = PlainAutomaton([t for i, t in enumerate(texts) if i % 3])
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].score == pytest.approx(plain.score(text), abs=1e-9)
        assert found[i].held_out == (i % 3 == 0) and found[i].n_tokens == len(text.split()) + 1


def test_language_model_adds_up(spark):
    # After "a b", and after the unseen "c a", every known word and one unknown word have a text of their own.
    learned = ["a b a", "b c b", "a c", "a b c"]
    ends = ["a", "b", "c", "zzz", ""]
    texts = learned + ["a b", "c a"] + [f"{start} {end}" for start in ("a b", "c a") for end in ends]
    found = {r.doc_id: r for r in language_model.score_documents(documents(spark, texts), F.col("doc_id") < 4).collect()}
    plain, tokens, words = PlainAutomaton(learned), 15, 4
    for group in (0, 1):
        steps = [found[6 + 5 * group + i].score for i in range(5)]
        # Without the end that follows each further word, the weights after the same two words add up to theirs.
        begun = found[4 + group].score - np.log10(plain_step(plain, ("a b", "c a")[group], "</end>"))
        total = sum(10 ** (s - begun - (np.log10(plain_step(plain, f"{('a b', 'c a')[group]} {e}", "</end>")) if e else 0)) for s, e in zip(steps, ends, strict=True))
        assert total == pytest.approx(1)
    assert found[0].train_tokens == tokens and found[9].n_known == 3 and found[9].held_out
    single = lambda c: np.log10((c + 1) / (tokens + words + 1))
    assert found[9].base_score == pytest.approx(single(4) + single(4) + single(0) + single(4))


def plain_step(plain, text, token):
    """The probability of ``token`` after ``text``."""
    state = (*plain.starts, *text.split())[-2:]
    while state not in plain.arcs:
        state = state[1:]
    return plain.weight(state, token)


def test_mix_keeps_texts_of_equal_id_and_length_apart(spark):
    texts = [text_of(i, 64) for i in range(8)]
    docs = spark.createDataFrame([(1, t, "en", "a", len(t)) for t in texts], SCHEMA)
    assert {r.text for r in mixing.mixed_documents(docs).collect()} == set(texts)


def test_mix_meets_targets(spark):
    rows = [(i, text_of(i, 5 + i % 90), "en", "abc"[min(i % 5, 2)], 0) for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix_sources(docs)[0].toPandas()
    per = found.groupby("source_size").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert per.target.sum() == pytest.approx(1.5 * found["size"].sum())
    assert (per.target <= 2 * per["size"] + 1e-6).all() and (found.taken <= 2 * found["size"]).all()
    assert ((per.taken / per.target - 1).abs() < 0.01).all()
    mixed = mixing.mixed_documents(docs).toPandas()
    assert sum(len(WORD.findall(t)) for t in mixed.text) == found.taken.sum()


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share out the words by weight; whoever is above its limit stops there, and the rest is shared anew."""
    left, shared = share * sum(sizes.values()), {}
    weight = {source: weights[i % len(weights)] for i, source in enumerate(sorted(sizes))}
    while len(shared) < len(sizes):
        free = [s for s in sizes if s not in shared]
        unit = left / sum(weight[s] for s in free)
        above = [s for s in free if unit * weight[s] > most * sizes[s]]
        for s in above or free:
            shared[s] = most * sizes[s] if above else unit * weight[s]
            left -= shared[s] if above else 0
    return shared


def test_shards_of_the_mix(spark):
    rows = [(i, text_of(i, 5 + i % 90), "en", "abcd"[min(i % 7, 3)], 0) for i in range(900)]
    rows += [(None, text_of(1000, 70), "en", "a", 0), (5, None, "en", "a", 0)]
    words = {}
    for _, text, _, source, _ in rows:
        words[source] = words.get(source, 0) + len(WORD.findall(text or ""))
    docs = spark.createDataFrame(rows, SCHEMA)
    chosen = mixing.mix_sources(docs, block_words=8)[0].toPandas()
    targets = plain_targets(words)
    for no, source in enumerate("abcd", 1):
        assert chosen.target[chosen.source_no == no].iloc[0] == pytest.approx(targets[source])
    blocks = mixing.mixed_blocks(docs, block_words=8).toPandas()
    length = blocks.text.str.split().str.len()
    last = blocks.groupby("source_no").block.transform("max")
    assert (length[blocks.block < last] == 8).all() and length.sum() == chosen.taken.sum()
    # Every run of words in a block stands in that order in the source's documents.
    laid = {no: " ".join(docs_of.text) for no, docs_of in chosen.merge(
        docs.withColumn("version", mixing._version(docs)).select("version", "text").toPandas(), "left", "version"
    ).query("size > 0").sort_values("start").groupby("source_no")}
    for row in blocks.itertuples():
        assert laid[row.source_no].split()[row.block * 8 : row.block * 8 + 8] == row.text.split()


def test_shards_have_the_sources_in_proportion(spark):
    targets = spark.createDataFrame([(1, 640_000, 960_000.0), (2, 640_000, 320_000.0)], "source_no long, source_size long, target double")
    slots = mixing.draw_slots(targets, shard_slots=2000).groupBy("shard").pivot("source_no", [1, 2]).count().toPandas()
    assert len(slots) == 10 and slots["1"].sum() == 15_000 and slots["2"].sum() == 5_000
    share = slots["1"] / (slots["1"] + slots["2"])
    # Drawn, so no two shards need be alike, but all are near three quarters.
    assert share.nunique() > 1 and ((share - 0.75).abs() < 0.05).all()


def test_permutation_is_one_to_one():
    for size in (1, 2, 7, 1000):
        index = np.arange(size)
        assert sorted(mixing.permuted(index, np.full(size, size), np.full(size, 5))) == index.tolist()


def test_fingerprints_hold_under_edits(spark):
    texts = [text_of(i, 100) + f" only{i} rare{i} odd{i}" for i in range(200)]
    made = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(documents(spark, [*texts, texts[0], texts[0] + " the"])).collect()}
    assert made[0] == made[200]
    assert fingerprints.likeness(made[0], made[201]) > 0.3 > 0.1 > fingerprints.likeness(made[0], made[1])


def test_neighbours_match_plain_python(spark, tmp_path):
    texts = [text_of(i, i % 7 + 1) for i in range(60)] + [None]
    documents(spark, texts).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.edited_sha256 for r in fingerprints.half_edited_fingerprints(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        half = len(text) // 2
        assert found[i] == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()


def test_toxicity_on_held_out_texts(spark):
    # "nastyish" and its like stand for insults, made up for the test.
    texts = [text_of(i, 40) + (f" nasty{'abcdef'[i % 6]}" if i % 4 == 0 else "") for i in range(400)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.learn_toxicity(docs, labels.where("doc_id < 300"))
    scores = docs.where("doc_id >= 300").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id % 4 == 0) for r in scores)


def test_encoding_is_that_of_whole_texts():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    codec, rng = bpe.Codec(bpe.read_ranks()), random.Random(2)
    parts = ["a", "B", " ", "  ", "\n", "\t", "é", "'s", "1", "<|endoftext|>", "。", "　", "🙂", ".", " the", "\r\n"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randrange(3000)))
        codec.shared = {p: codec.piece(p) for p, is_chunk in bpe.cut(text.encode()) if is_chunk and rng.random() < 0.5}
        ids, decoded = codec(text)
        expected = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded.decode() == plain.decode(expected, skip_special_tokens=False)


def test_shared_passages_travel_as_ids_only(spark):
    passage = text_of(42, 3000)
    docs = documents(spark, [f"{text_of(i, 50)} {passage}" for i in range(20)])
    shared = bpe.shared_chunks(docs, bpe.read_ranks())
    known = bpe.Codec(bpe.read_ranks(), shared).shared
    repeated = {p for p, is_chunk in bpe.cut(passage.encode()) if is_chunk and len(p) <= bpe.SHARED_BYTES}
    assert len(known) == len(shared) and len(repeated & set(known)) >= len(repeated) - 2 > 0
    assert all(found == bpe.Codec(bpe.read_ranks()).piece(text) for text, found in list(known.items())[:3])
    assert sum(map(len, shared)) < sum(map(len, known))


def test_pipeline_stages_keep_the_columns(spark, tmp_path):
    texts = [text_of(i, 60) for i in range(30)] + [text_of(0, 60)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} == set(range(30))


def test_lines_of_tabs_are_blank(spark):
    found = lines.repeated_lines(documents(spark, ["\t\nx\n\t\n \x0b\n \x0b\nx"])).collect()
    assert [(r.line_no, r.first_line_no) for r in found] == [(5, 1)]


def test_top_k_needs_few_tasks_for_large_tables():
    queries, vectors = topk.block_numbers(300_000, 15_000_000, 64, 12)
    assert queries * vectors < 1000
    assert topk.block_numbers(1000, 50_000, 64, 6) == (1, 6)


def test_best_of_a_block_spans_its_strips():
    random_numbers = np.random.default_rng(5)
    values = random_numbers.integers(-9, 9, (topk.VECTOR_ROWS + 50, 3))
    ids = np.arange(len(values)) * 2
    asked, query_ids = values[-topk.QUERY_ROWS - 5 :], ids[-topk.QUERY_ROWS - 5 :]
    found = {}
    for part in topk._best(ids, values, query_ids, asked, 4):
        for row in part.itertuples():
            found.setdefault(row.query_id, []).append((-row.score, row.vec_id))
    assert len(found) == len(asked)
    for i in range(0, len(asked), 97):
        scores = [(-int(s), int(x)) for s, x in zip(values @ asked[i], ids, strict=True) if x != query_ids[i]]
        assert found[query_ids[i]] == sorted(scores)[:4]


def test_kept_tables_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffles() -> set[str]:
        return {f.name for folder in folders for f in Path(folder).rglob("shuffle_*")}

    before = shuffles()
    kept = keep(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "shuffled")
    # Spark removes them in the background.
    end = time.time() + 10
    while shuffles() - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffles() - before
    assert len(kept.collect()) == 7

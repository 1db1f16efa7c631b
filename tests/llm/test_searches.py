"""Searches compared with plain versions that score every document, word or vector."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from upkeep.llm import vector_search
from upkeep.llm.ranked_search import ranked_search
from upkeep.llm.spelling import spelling_variants
from upkeep.llm.vector_search import nearest_vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_ranking(docs, items, k):
    held = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text in docs]
    documents, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(word for _, c in held for word in c)
    rows = []
    for item, text in items:
        asked, scores = Counter(TERM.findall((text or "").translate(LOWER))), []
        for doc, c in held:
            m = 100 - 25 + 25 * sum(c.values()) * documents // total
            score = sum(times * math.floor(1000 * math.log((2 * documents + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w, times in asked.items() if w in c)
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        rows += [(item, rank, None if none else doc, -score) for rank, (score, none, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def test_ranked_search_equals_a_plain_ranking(spark, monkeypatch):
    monkeypatch.setattr("upkeep.llm.ranked_search.BLOCK_POSTINGS", 50)
    words = [f"w{i}" for i in range(40)]
    rng = np.random.default_rng(1)
    text = lambda n: " ".join(words[min(int(x), 39)] for x in rng.exponential(8, n))
    docs = [(i, text(int(rng.integers(0, 60)))) for i in range(150)]
    docs += [(150, None), (151, ""), (152, "W1,w1;É é--w39"), (153, "w39 " * 5000), (154, docs[3][1]), (155, docs[3][1]), (None, docs[3][1]), (156, "...")]
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, "nowhere"), (22, "É É w39"), (None, "w2 w3")]
    rows = spark.createDataFrame([(d, t, i) for i, (d, t) in enumerate(docs)], "doc_id long, text string, score int").repartition(3)
    found = ranked_search(rows, spark.createDataFrame(items, "item_id int, text string"), 4)
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, items, 4)


def test_ranked_search_reads_large_query_sets_in_parts_and_accepts_empty_tables(spark, monkeypatch):
    monkeypatch.setattr("upkeep.llm.ranked_search.QUERY_BYTES", 20)
    docs, items = [(i, f"a{i % 3} b{i % 5}") for i in range(30)], [(i, f"a{i} b{i}") for i in range(9)]
    rows, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    expected = plain_ranking(docs, [(str(i), t) for i, t in items], 20)
    assert sorted(map(tuple, ranked_search(rows, asked).collect()), key=str) == expected
    assert ranked_search(rows.limit(0), asked).count() == ranked_search(rows, asked.limit(0)).count() == 0


def plain_neighbours(rows, asked, k):
    good = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    unit = lambda v: v / np.linalg.norm(v)
    found = []
    for q in asked:
        if q in good:
            near = sorted((-round(float(unit(v) @ unit(good[q])), 12), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
            found += [(q, rank, i, -score) for rank, (score, i) in enumerate(near[:k], 1)]
    return sorted(found)


def test_small_vector_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(60)]
    rows += [(i, rows[7][1]) for i in range(60, 80)]  # more copies than a result holds
    rows += [(80, None), (81, []), (82, [0.0] * 8), (83, [float("nan")] + [1.0] * 7), (84, [float("inf")] * 8), (85, [None] + [1.0] * 7), (None, [1.0] * 8), (86, [1.0, 2.0]), (87, [2.0, 1.0])]
    frame = spark.createDataFrame(rows + rows[:3], "vec_id long, embedding array<double>").repartition(3)
    found = nearest_vectors(frame.where("vec_id % 5 in (0, 1, 2)").dropDuplicates(["vec_id"]), frame, 5).collect()
    got = sorted((r.query_id, r["rank"], r.id, round(r.score, 12)) for r in found)
    assert got == plain_neighbours(rows, [i for i, _ in rows if i is not None and i % 5 in (0, 1, 2)], 5)
    assert nearest_vectors(frame.limit(0), frame).count() == nearest_vectors(frame, frame.limit(0)).count() == 0


def test_forests_find_nine_tenths_of_the_nearest_vectors_without_reading_all(monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(400, 32))
    vectors = centres[rng.integers(0, 400, 20_000)] + 0.5 * rng.normal(size=(20_000, 32))
    read = []
    search = vector_search.Forest.search
    monkeypatch.setattr(vector_search.Forest, "search", lambda self, q: (read.append(len(c)) or c for c in search(self, q)))
    ids, asked = np.arange(20_000), np.arange(0, 20_000, 50)
    hits = 0
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for query, near, _ in vector_search._nearest(ids, vectors, asked, vectors[asked], 5):
        cosines = units @ units[query]
        cosines[query] = -2
        hits += len(set(near) & set(np.argsort(-cosines)[:5]))
    assert hits / (5 * len(asked)) >= 0.9
    assert np.mean(read) < 0.2 * len(ids)


@pytest.mark.parametrize("piece", [3, 20_000])
def test_spelling_variants_equal_a_comparison_of_all_words(spark, monkeypatch, piece):
    monkeypatch.setattr("upkeep.llm.spelling.PIECE_WORDS", piece)
    rng = np.random.default_rng(4)
    texts = []
    for _ in range(30):  # made-up words, with made-up misspellings of the more frequent ones
        word = "".join(rng.choice(list("enté×z"), 7))
        texts.append(" ".join([word.capitalize()] * int(rng.integers(2, 60))))
        for _ in range(4):
            at, n = int(rng.integers(0, 7)), int(rng.integers(1, 12))
            texts += [" ".join([word[:at] + "n" + word[at + 1:]] * n), ", ".join([word[:at] + word[at + 1:]] * n), "9".join([word[:at] + "e" + word[at:]] * n)]
    texts += [None, "", "x " * 9, "ÉÉÉÉÉÉÉ " * 9, "e" * 3000 + " " + "e" * 3001]
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 2}

    def near(x, y):
        if len(x) == len(y):
            return sum(a != b for a, b in zip(x, y)) == 1
        short, long = sorted((x, y), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    others = {w: [o for o in words if near(w, o)] for w in words}
    best = {w: min(o, key=lambda x: (-words[x], x)) for w, o in others.items() if o}
    form = {w: f for w, f in best.items() if words[f] >= 3 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = spelling_variants(rows, least=2, times=3).collect()
    assert {tuple(r) for r in found} == {(w, form.get(w), root(w), n, len(others[w]), words.get(form.get(w))) for w, n in words.items()}
    assert len(found) == len(words) and form
    assert spelling_variants(rows.limit(0)).count() == 0

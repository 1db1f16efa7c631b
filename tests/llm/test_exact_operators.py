"""Corpus operators against brute force.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from upkeep.llm.decontamination import contamination
from upkeep.llm.jobs import packed_sequences
from upkeep.llm.ngram_join import near_duplicates, shingles
from upkeep.llm.packing import pack_documents
from upkeep.llm.quality_rules import BASE, PROSE, Policy, ablation, ledger, measured, passes
from upkeep.llm.sharding import balanced_shards, differencing
from pyspark.sql import functions as F

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "ul")]
ODD = [None, "", " \t\n", "one", "one one one one one one", "İK É é", "x " * 30_000, "a\x0bb\x0cc", "#$ | <>\n#$ | <>\n\n\n"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(words))


def edited(text: str, seed: int, changes: int) -> str:
    words, draw = text.split(), random.Random(seed)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


def test_measurements_match_a_plain_count(spark):
    texts = ODD + [prose(n, 80) for n in range(5)] + [prose(1, 20) + "\n" + prose(1, 20) + " " + prose(2, 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("failures_before", F.lit(1))
    for row in measured(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.dup_line_chars == sum(len("".join(re.findall(r"[^\x20\x09-\x0D]", x))) for i, x in enumerate(lines) if x in lines[:i])


def test_prose_keeps_a_long_text_with_one_short_repeated_line(spark):
    clean = "\n".join(["Read more here", prose(1, 90), "Read more here"])
    copied = "\n".join([prose(2, 40), prose(2, 40), prose(3, 30)])
    docs = spark.createDataFrame([(1, clean), (2, copied)], "doc_id long, text string")
    rows = ledger(measured(docs)).cache()
    for policy in (PROSE, Policy("lines", 1, ("repeated_line_text",))):
        assert [r.doc_id for r in rows.where(passes(policy)).collect()] == [1]


def test_policies_and_ablation_only_compare_bits(spark):
    docs = spark.createDataFrame([(1, prose(1, 90)), (2, "few words"), (3, "a b " * 60)], "doc_id long, text string")
    rows = ledger(measured(docs)).cache()
    assert {r.doc_id for r in rows.where(passes(PROSE)).collect()} == {1}
    found = {r.rule: (r.failed, r.only_this) for r in ablation(rows, BASE).collect()}
    assert found == {"too_few_words": (1, 1), "repeated_phrases": (1, 1)}


def test_shared_spans_match_a_plain_search(spark):
    items = [(1, prose(100, 25)), (2, prose(101, 10)), (3, "Only four Words here"), (4, None), (5, "..."), (1, prose(100, 25))]
    texts = ODD + [prose(n, 40) + " " + x for n, x in enumerate([prose(100, 25), prose(100, 9), prose(101, 10).upper(), "only four, words; here!", "only four words"])]
    texts.append("prefix " + " ".join(prose(100, 25).split()[7:19]) + " " + prose(101, 10))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    upper = {c: c + 32 for c in range(65, 91)}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(upper))
    for row in contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect():
        words, hit, names = split(texts[row.doc_id]), set(), set()
        for item, text in items:
            own = split(text)
            span = min(10, len(own))
            windows = {tuple(own[i:i + span]) for i in range(len(own) - span + 1)} if own else set()
            for i in range(len(words) - span + 1):
                if tuple(words[i:i + span]) in windows:
                    hit |= set(range(i, i + span))
                    names.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names)), texts[row.doc_id]


def test_greek_capitals_match_whatever_punctuation_follows(spark):
    words = ["ΟΔΟΣ", "ΛΟΓΟΣ", "ΤΟΠΟΣ", "ΝΟΜΟΣ", "ΧΡΟΝΟΣ"] * 2
    docs = spark.createDataFrame([(1, ".".join(words))], "doc_id long, text string")
    row = contamination(docs, spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).first()
    assert (row.n_words, row.n_hit, row["items"]) == (10, 10, ["7"])


def test_near_duplicate_groups_match_all_pairs(spark):
    texts = ODD + [prose(n, 60 + 9 * n) for n in range(12)] + [edited(prose(n % 3, 60 + 9 * (n % 3)), n, n % 5) for n in range(30)] + [prose(0, 60), "One", "one"]
    texts += [edited(prose(99, 150), n, 2 + n % 6) for n in range(40)]  # a cluster on both sides of the threshold
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("id", F.lit("clash"))
    sets = [set(shingles(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(i, len(s), group[i]) for i, s in enumerate(sets)}


def test_differencing_balances_and_shards_keep_groups(spark):
    sizes = [random.Random(3).randrange(1, 1000) for _ in range(2000)]
    sums = Counter()
    for shard, size in zip(differencing(sizes, 8), sizes):
        sums[shard] += size
    assert max(sums.values()) - min(sums.values()) <= 2
    assert differencing([], 8) == []
    rows = spark.createDataFrame([(i, i % 90 + 1, f"t{i % 90}") for i in range(900)], "doc_id long, size long, text string")
    dealt = balanced_shards(rows, "size", F.col("text"), 8, "doc_id").collect()
    assert len(dealt) == 900 and all(len({r.shard for r in dealt if r.text == t}) == 1 for t in ("t0", "t7"))
    for shard in {r.shard for r in dealt}:
        slots = sorted(r.slot for r in dealt if r.shard == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("source", ["one", None])
def test_packing_keeps_every_token_and_separates_conflicts(spark, source):
    rows = [(i, (i * 37) % 250, source if i % 3 else f"s{i % 7}", i % 40) for i in range(300)] + [(None, None, None, None)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, tokens long, source string, cluster long"), 100, 3).collect()
    facts = {r[0]: r for r in rows}
    tokens, bins = Counter(), {}
    for p in packed:
        tokens[p.doc_id] += p.tokens
        bins.setdefault(p.bin, []).append(p)
    assert tokens == {r[0]: r[1] or 0 for r in rows}
    for held in bins.values():
        assert sum(p.tokens for p in held) == held[0].bin_tokens <= 100
        for place in (2, 3):
            kinds = [facts[p.doc_id][place] for p in held if facts[p.doc_id][place] is not None]
            assert len(kinds) == len(set(kinds))


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    texts = [prose(1, 150), edited(prose(1, 150), 1, 1), edited(prose(1, 150), 2, 1), prose(2, 150), None, " ", " "]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    bins = {r.doc_id: r.bin for r in packed_sequences(spark, str(tmp_path)).collect()}
    assert len(bins) == len(texts) and len({bins[i] for i in range(3)}) == 3
    assert bins[3] in {bins[i] for i in range(3)} and bins[5] != bins[6]


def test_packing_does_not_depend_on_the_order_of_rows(spark):
    draw = random.Random(5)
    rows = [(i, draw.randint(0, 300), f"s{draw.randint(0, 9)}", draw.randint(0, 50)) for i in range(400)]
    packs = []
    for _ in range(2):
        draw.shuffle(rows)
        docs = spark.createDataFrame(rows, "doc_id long, tokens long, source string, cluster long")
        packs.append(sorted(map(tuple, pack_documents(docs, 512, 3).collect())))
    assert packs[0] == packs[1]


def test_shards_replace_columns_of_their_names(spark):
    rows = spark.createDataFrame([(i, 10, "old", "old") for i in range(40)], "id long, size long, shard string, slot string")
    found = balanced_shards(rows, "size", F.col("id"), 4, "id")
    assert found.columns.count("shard") == found.columns.count("slot") == 1
    assert {r.shard for r in found.collect()} == set(range(4))
    assert balanced_shards(rows.limit(0), "size", F.col("id"), 4).count() == 0

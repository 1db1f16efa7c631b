"""Round trips of files, and held-out accuracy of the trained operators.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from upkeep.llm.common import checkpointed, labelled_sample
from upkeep.llm.jobs import packed
from upkeep.llm.language_id import fit_languages, language
from upkeep.llm.quality_classifier import fit_quality, quality_score
from upkeep.llm.token_store import WordEncoder, pack, read_tokens, unpack, write_tokens
from upkeep.llm.toxicity import fit_toxicity, maximal_segments, toxic_passages
from upkeep.llm.warc import MAGIC, page_id, read_archives, with_revisits, write_archives

LETTERS = {"xx": "abcdefghijkl", "yy": "mnopqrstuvwé"}


def text(seed: int, words: int = 60, letters: str = "abcdefghijklmnopqrst") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 7))) for _ in range(words))


def test_archives_come_back_from_small_ranges(spark, tmp_path):
    pages = [(i, f"http://site/{i}", (text(i % 30, 300) if i % 4 else "small").encode()) for i in range(120)]
    pages += [(120, None, None), (121, "http://site/\r\nx", os.urandom(50_000)), (None, "u", b"no id")]
    rows = with_revisits(spark.createDataFrame(pages, "record_id long, target_uri string, payload binary"))
    archives = checkpointed(write_archives(rows.repartition(3), str(tmp_path)))
    found = read_archives(spark, archives, split_bytes=5_000).withColumn("id", page_id("record_id")).collect()
    assert len(found) == len(pages)
    last = {}
    for i, _, payload in pages:
        if i is not None and len(payload or b"") >= 1000:
            last[payload] = max(i, last.get(payload, -1))
    by_id = {r.id: r for r in found}
    for i, _, payload in pages:
        row, payload = by_id[str(i) if i is not None else ""], payload or b""
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = i is not None and last.get(payload, i) != i
        assert row.record_type == ("revisit" if revisit else "response")
        assert row.refers_to == (f"<urn:page:{last[payload]}>" if revisit else None)
        assert (bytes(row.payload) == payload) if not revisit else row.payload is None


def test_simple8b_round_trip():
    draw = np.random.default_rng(1)
    for top in (2, 300, 50_000, 1 << 59):
        ids = draw.integers(0, top, 5_000).astype(np.uint64)
        assert (unpack(pack(ids)) == ids).all()
    assert len(unpack(pack(np.zeros(0, np.uint64)))) == 0


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "  two  spaces\nand lines\t tab", "don't <|endoftext|> É x é", *[text(i, 40) for i in range(30)], "word " * 20_000]
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "key long, text string").repartition(4)
    files = checkpointed(write_tokens(docs, str(tmp_path), path, 2, 3))
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, plain in zip(read_tokens(spark, files).orderBy("key").collect(), texts, strict=True):
        expected = tokenizer.encode(plain or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.token_ids) == (start, len(expected), expected)
        start += len(expected)


def test_texts_without_spaces_are_packed_by_their_tokens(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [text(1, 4000).replace(" ", ""), "长文本没有空格" * 400, text(2), "", None]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    pieces = packed(docs).collect()
    assert max(p.bin_tokens for p in pieces) <= 2048
    for i, plain in enumerate(texts):
        assert sum(p.tokens for p in pieces if p.doc_id == i) == len(tokenizer.encode(plain or "", add_special_tokens=False).ids) + 1


def test_segments_are_maximal():
    assert maximal_segments([(0, 4.0), (2, 4.0), (50, 3.0)], -1.0) == [(0, 3, 7.0), (50, 51, 3.0)]
    assert maximal_segments([], -1.0) == []


def test_toxic_words_are_found_in_unseen_texts(spark):
    bad = ["vilewordone", "vilewordtwo"]
    made = lambda i: text(i) + (" " + " ".join(bad) + " " + text(i + 9999, 5) if i % 5 == 0 else "")
    model = fit_toxicity(spark.createDataFrame([(made(i), int(i % 5 == 0)) for i in range(300)], "text string, label int"))
    new = spark.createDataFrame([(i, made(i)) for i in range(1000, 1050)] + [(1, None), (2, "")], "id long, text string")
    for row in new.select("id", toxic_passages(model, "text").alias("x")).collect():
        assert (row.x.score >= 0.3) == (row.id >= 1000 and row.id % 5 == 0)
    assert fit_toxicity(spark.createDataFrame([], "text string, label int")).probability(0.0) < 0.3


def test_quality_tells_noise_from_prose_on_unseen_texts(spark):
    made = lambda i: text(i) if i % 3 else text(i).replace(" ", "$$ ## ").upper()
    model = fit_quality(spark.createDataFrame([(made(i), int(i % 3 > 0)) for i in range(400)], "text string, label int"))
    new = spark.createDataFrame([(i, made(i)) for i in range(1000, 1060)] + [(1, None), (2, "")], "id long, text string")
    scores = {r.id: r.s for r in new.select("id", quality_score(model, "text").alias("s")).collect()}
    assert all((s >= 0.3) == (i % 3 > 0) for i, s in scores.items() if i >= 1000) and all(0 <= s <= 1 for s in scores.values())


def test_languages_of_unseen_texts(spark):
    rows = [(text(i, letters=LETTERS[k]), k) for i in range(40) for k in LETTERS] + [(None, "xx"), ("abc", None)]
    model = fit_languages(spark.createDataFrame(rows, "text string, label string"))
    new = [(k, text(i + 500, letters=LETTERS[k])) for i in range(20) for k in LETTERS] + [("und", None), ("und", ""), ("und", "123 $$")]
    for row in spark.createDataFrame(new, "lang string, text string").select("lang", language(model, "text").alias("x")).collect():
        assert row.x.lang == row.lang and 0 <= row.x.score <= 1
    assert fit_languages(spark.createDataFrame([], "text string, label string")).predict(["abc"])[0] == ["und"]


def test_records_of_a_stored_archive_are_part_of_their_payload(spark, tmp_path):
    inner = checkpointed(write_archives(with_revisits(spark.createDataFrame(
        [(i, "u", os.urandom(3_000)) for i in range(6)], "record_id long, target_uri string, payload binary")).coalesce(1), str(tmp_path / "inner")))
    stored = open(inner.first().file, "rb").read()  # incompressible, so its records lie in the outer archive as they are
    pages = [(i, "u", stored if i == 5 else text(i, 3_000).encode()) for i in range(12)]
    outer = checkpointed(write_archives(with_revisits(spark.createDataFrame(pages, "record_id long, target_uri string, payload binary")).coalesce(1), str(tmp_path / "outer")))
    members = [m.start() for m in re.finditer(re.escape(MAGIC), open(outer.first().file, "rb").read())]
    assert len(members) > len(pages) + 1  # a range can start at an inner record
    for split in members[6:]:
        found = read_archives(spark, outer, split_bytes=split).collect()
        assert sorted((int(r.record_id.split(":")[-1][:-1]), bytes(r.payload)) for r in found) == [(i, p) for i, _, p in pages]


def test_encoding_many_different_words_leaves_no_memory_behind():
    import pyarrow as pa

    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder([text(0)])
    before = tracemalloc.start() or tracemalloc.get_traced_memory()[0]
    arrow = pa.total_allocated_bytes()
    for i in range(3):
        encoder([text(100 * i + k, 2_000) for k in range(20)])
    after = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert after - before < 1_000_000 and pa.total_allocated_bytes() - arrow < 1_000_000


def test_samples_hold_the_smallest_hashes_of_each_label(spark):
    rows = spark.range(5_000).selectExpr("id", "if(id % 10 = 0, null, id % 3) as label", "1 as other")
    found = {(r.id, r.label) for r in labelled_sample(rows.union(rows.limit(50)), "id", "label", 100).collect()}
    hashed = rows.dropna().select("id", "label", F.xxhash64("id").alias("h")).collect()
    expected = {(r.id, r.label) for k in range(3) for r in sorted((r for r in hashed if r.label == k), key=lambda r: r.h)[:100]}
    assert found == expected
    assert labelled_sample(rows.limit(0), "id", "label", 100).count() == 0

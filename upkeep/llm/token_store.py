"""Token ids of a corpus in compact, ordered files.

Ids are packed with Simple-8b coding: a 64-bit word holds a 4-bit selector and as many equal-width
ids as fit its other 60 bits.  A word with the escape selector holds a single value of up to 60 bits, so that one
large value does not widen its neighbours.  A file is a row of blocks, each with the keys and lengths of its documents
and its words, then an index of the blocks' offsets, by which tasks read and decode any block on its own.

File layout, little-endian: b"TOKIDS01", blocks, index, int64 offset of the index, int64 number of blocks.
Block: int64 documents, ids and words; then int64 keys, int64 lengths and uint64 words.
Index: int64 block offset, documents and ids for each block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.common import chunks
from upkeep.llm.files import opened, write_whole

NAME = b"TOKIDS01"
#: (ids in a word, bits of each), by selector.  The last is the escape.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
BLOCK_IDS = 1 << 20
#: Texts, and their characters, that are split into pieces at a time.
TEXTS, CHARS = 4096, 16_000_000
#: Words that are encoded in one go.
JOINED_WORDS = 20_000
NULL_KEY = np.iinfo(np.int64).min


def pack(ids: np.ndarray) -> np.ndarray:
    """Simple-8b words of ids below 2**60."""
    n = len(ids)
    ids = ids.astype(np.uint64)
    if n and int(ids.max()) >> 60:
        raise ValueError("an id needs more than 60 bits")
    choice = np.full(n, len(LAYOUTS) - 1, np.int8)
    widest = int(ids.max()).bit_length() if n else 0
    for selector in range(len(LAYOUTS) - 2, -1, -1):  # the layout with the most ids that fits, at every place
        count, bits = LAYOUTS[selector]
        if bits >= widest:
            choice[:max(0, n - count + 1)] = selector
            continue
        wide = np.concatenate([[0], np.cumsum(ids >> np.uint64(bits) != 0, dtype=np.int32)])
        choice[:max(0, n - count + 1)][wide[count:] == wide[:max(0, n - count + 1)]] = selector
    starts, at = [], 0
    counts = np.array([c for c, _ in LAYOUTS])
    steps = counts[choice].tolist()
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    selectors = choice[starts] if n else np.zeros(0, np.int8)
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(LAYOUTS):
        mine = np.flatnonzero(selectors == selector)
        for k in range(count if len(mine) else 0):
            words[mine] |= ids[starts[mine] + k] << np.uint64(k * bits)
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` packed."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in LAYOUTS])[selectors]
    ends = np.cumsum(counts)
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector, (count, bits) in enumerate(LAYOUTS):
        mine = np.flatnonzero(selectors == selector)
        if len(mine):
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(bits)
            values = (words[mine, None] >> shifts) & np.uint64((1 << bits) - 1)
            ids[(ends[mine] - count)[:, None] + np.arange(count)] = values
    return ids


def _is_word(piece: str) -> bool:
    """Whether a piece is letters alone, also after tokenizers have put it in lower case and composed it."""
    return piece.isalpha() and (piece.isascii() or normalize("NFC", piece.lower()).isalpha())


class WordEncoder:
    """Encodes texts with a tokenizer file whose tokens span neither white space nor the end of a word of letters.

    Such a tokenizer gives a text the ids of its words and of what lies between them, one after the other, so each different word of
    the texts is encoded once.  Nothing is remembered between calls, so the texts of a call bound the memory.  Special tokens
    are not added.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def _parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each part, one after the other, and how many each has.  Many words encoded as one text take far less time than one by one."""
        word = np.fromiter(map(_is_word, parts), bool, len(parts))
        sizes, ids = np.zeros(len(parts), np.int64), []
        places = np.flatnonzero(word)
        odd = [np.flatnonzero(~word)]
        for start in range(0, len(places), JOINED_WORDS):
            own = places[start:start + JOINED_WORDS]
            joined = self.tokenizer.encode(" ".join([parts[i] for i in own.tolist()]), add_special_tokens=False)
            counts = np.bincount(joined.word_ids)
            if len(counts) == len(own):
                sizes[own] = counts
                ids.append((own, np.array(joined.ids, "<u4")))
            else:  # some word is more than one to the tokenizer
                odd.append(own)
        rest = np.concatenate(odd)
        encoded = self.tokenizer.encode_batch_fast([parts[i] for i in rest.tolist()], add_special_tokens=False)
        sizes[rest] = [len(e.ids) for e in encoded]
        ids.append((rest, np.fromiter(chain.from_iterable(e.ids for e in encoded), "<u4")))
        ends, whole = np.cumsum(sizes), np.zeros(int(sizes.sum()), "<u4")
        for own, found in ids:
            whole[_spread(ends[own] - sizes[own], sizes[own])] = found
        return whole, sizes

    def _coded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(first part of each text, part numbers, ids of the parts, their sizes)."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        pieces = split.flatten().dictionary_encode()
        slots: dict[str, int] = {"": 0}
        halves = []  # a word and the full stops or commas that follow it, or a piece and nothing
        for piece in pieces.dictionary.to_pylist():
            word = piece.rstrip(".,")
            if word == piece or not _is_word(word):
                halves += slots.setdefault(piece, len(slots)), 0
            else:
                halves += slots.setdefault(word, len(slots)), slots.setdefault(piece[len(word):], len(slots))
        numbers = np.array(halves, np.int64).reshape(-1, 2)[pieces.indices.to_numpy()].ravel()
        return 2 * split.offsets.to_numpy(), numbers, *self._parts(list(slots))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if not texts:
            return []
        first, numbers, ids, sizes = self._coded(texts)
        own = sizes[numbers]
        whole = ids[_spread((np.cumsum(sizes) - sizes)[numbers], own)]
        cuts = np.concatenate([[0], np.cumsum(own)])[first].tolist()
        return [whole[a:b] for a, b in zip(cuts, cuts[1:])]

    def counts(self, texts: list[str]) -> np.ndarray:
        """How many ids each text has."""
        if not texts:
            return np.zeros(0, np.int64)
        first, numbers, _, sizes = self._coded(texts)
        return np.diff(np.concatenate([[0], np.cumsum(sizes[numbers])])[first])


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1`` ... of each run."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_count(text: Column | str, tokenizer: str) -> Column:
    """How many ids ``write_tokens`` stores for a text, its end included."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoder, found = word_encoder(tokenizer), []
        for part in chunks(iter([texts.to_frame("text")]), "text", TEXTS, CHARS):
            found += (encoder.counts([t if isinstance(t, str) else "" for t in part.text]) + 1).tolist()
        return pd.Series(found, dtype="int64")

    return count(text)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, files: int) -> DataFrame:
    """Encode (key long, text string) and write ``files`` files in ascending order of key below ``folder``.

    Every document gets ``end_id`` after its ids; a null or empty text has only that.  A null key comes first; rows with
    equal keys come in any order.  Returns (part, file, documents, ids) for each file; the files
    are written when it is read.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, encode, end, index = TaskContext.get(), word_encoder(tokenizer), np.array([end_id], "<u4"), []
        name = f"{folder}/tokens-{task.partitionId():06d}.bin"

        def fill(stream) -> None:
            stream.write(NAME)
            at, keys, lengths, ids, held = len(NAME), [], [], [], 0

            def block() -> None:
                nonlocal at, held
                words = pack(np.concatenate(ids))
                stream.write(np.array([len(keys), held, len(words)], "<i8").tobytes())
                for part, kind in ((keys, "<i8"), (lengths, "<i8"), (words, "<u8")):
                    stream.write(np.asarray(part, kind).tobytes())
                index.append((at, len(keys), held))
                at += 24 + 16 * len(keys) + 8 * len(words)
                keys.clear(), lengths.clear(), ids.clear()
                held = 0

            for frame in chunks(frames, "text", TEXTS, CHARS):
                encoded = encode([t if isinstance(t, str) else "" for t in frame.text])
                for key, own in zip(frame.key, encoded):
                    keys.append(int(key) if isinstance(key, str) else NULL_KEY)
                    lengths.append(len(own) + 1)
                    ids += [own, end]
                    held += lengths[-1]
                    if held >= BLOCK_IDS:
                        block()
            if keys:
                block()
            stream.write(np.array(index, "<i8").tobytes())
            stream.write(np.array([at, len(index)], "<i8").tobytes())

        write_whole(name, str(task.taskAttemptId()), fill)
        yield pd.DataFrame({"part": [task.partitionId()], "file": [name], "documents": [sum(x[1] for x in index)], "ids": [sum(x[2] for x in index)]})

    ordered = docs.select(F.col("key").cast("string"), "text", F.col("key").alias("_order")).repartitionByRange(files, "_order").sortWithinPartitions("_order")
    return ordered.select("key", "text").mapInPandas(write, "part int, file string, documents long, ids long")


def _blocks(stream) -> np.ndarray:
    stream.seek(stream.size() - 16)
    at, count = np.frombuffer(stream.read(16), "<i8")
    stream.seek(int(at))
    return np.frombuffer(stream.read(24 * int(count)), "<i8").reshape(-1, 3)


def read_tokens(spark: SparkSession, files: DataFrame, ids: bool = True) -> DataFrame:
    """Read the documents of files that ``write_tokens`` listed.

    Columns: key long, start long (ids of all documents before it), n_tokens long, ids_crc32 long (of the ids as
    little-endian unsigned 32-bit integers), token_ids array<int> (null without ``ids``).  Each file is read
    block by block.
    """
    listed = files.orderBy("part").collect()  # a row for each file
    starts = np.cumsum([0] + [f.ids for f in listed]).tolist()
    schema = "key long, start long, n_tokens long, ids_crc32 long, token_ids array<int>"
    if not listed:
        return spark.createDataFrame([], schema)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, start in zip(frame.file, frame.start):
                store, path = opened(file)
                with store.open_input_file(path) as stream:
                    for at, _, _ in _blocks(stream):
                        stream.seek(int(at))
                        n, _, words = np.frombuffer(stream.read(24), "<i8").tolist()
                        keys = np.frombuffer(stream.read(8 * n), "<i8")
                        lengths = np.frombuffer(stream.read(8 * n), "<i8")
                        values = unpack(np.frombuffer(stream.read(8 * words), "<u8")).astype("<u4")
                        ends = np.cumsum(lengths)
                        own = [values[e - k:e] for e, k in zip(ends.tolist(), lengths.tolist())]
                        yield pd.DataFrame({
                            "key": pd.array(keys, "Int64"), "start": start + ends - lengths, "n_tokens": lengths,
                            "ids_crc32": [zlib.crc32(x.tobytes()) for x in own],
                            "token_ids": [x.astype(np.int32) for x in own] if ids else None,
                        }).assign(key=lambda f: f.key.mask(keys == NULL_KEY))
                        start += int(ends[-1])

    parts = spark.createDataFrame([(f.file, s) for f, s in zip(listed, starts)], "file string, start long")
    return parts.repartition(len(listed)).mapInPandas(read, schema)

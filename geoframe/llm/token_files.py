"""Token-id files in a compact binary format, written and read in parallel.

Ids are compressed with a static range asymmetric numeral system (rANS). One
frequency table, counted over the whole corpus, serves all blocks. A block holds
whole documents in ascending doc_id order, about 2^18 ids, and stands alone:
1,024 interleaved coders take turns, so numpy handles that many ids per step.
Every 128 steps the coders' states and the place in the data are kept as a
checkpoint, from which decoding can start, and each block has a CRC-32.

A folder of token files has two Parquet datasets that Spark writes and reads on
any shared store: ``frequencies`` (id, frequency) and ``blocks``, one row per
block with its packed ids as a binary column.
"""

from __future__ import annotations

import json
import posixpath
import re
import zlib
from array import array
from collections.abc import Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoframe.session import Workspace

LANES = 1024
BLOCK_IDS = 1 << 18
CHECKPOINT_STEPS = 128
PRECISION = 20  # frequencies sum to 2^20
LOWEST = np.uint64(1 << 31)  # coder states stay in [2^31, 2^63)
REMEMBERED = 600_000  # new words until a worker drops those that it has not met since the last time

# ---- texts to ids ----

_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_MARKS = '{}.,;:!?()%*$&#@"/+=-'
_ODD = "[^ \n0-9{0}{1}]".format(_LETTERS, _MARKS)
# letters, digits or marks alone; what has any other character up to the next space; white space
_SPLIT = re.compile(" ?(?:[{0}]++|[0-9]++|[{1}]++)(?!{2})| ?[^ \n]+|[ \n]+(?![^ \n])|[ \n]".format(_LETTERS, _MARKS, _ODD))
_ID = attrgetter("id")
_PLAIN = re.compile(" ?[0-9{0}{1}]+".format(_LETTERS, _MARKS))


class WordIds(dict):
    """Packed ids of the parts of texts, for byte-level BPE tokenizers without a normaliser.

    Such tokenizers cut a text into letters, digits, marks and white space, with
    one space before them, and never join these parts, so each is encoded on its
    own and remembered. Words with characters whose kind is not sure stay whole.
    Those next to further white space have no entry of their own (None).
    """

    def __init__(self, tokenizer: str):
        about = json.loads(tokenizer)
        step = about["pre_tokenizer"]
        if about["normalizer"] or step["type"] != "ByteLevel" or step["add_prefix_space"] or not step["use_regex"]:
            raise ValueError("only byte-level tokenizers without normaliser and added space are supported")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.added = [token["content"] for token in about["added_tokens"]]
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that byte-level vocabularies write as themselves
        others = [b for b in range(256) if b not in own]
        self.written = {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.space = self.written[32]
        self.older: dict[str, bytes | None] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def __missing__(self, part: str) -> bytes | None:
        packed = self.older.get(part) or self.packed(part)
        if len(part) <= 40:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[part] = packed
        return packed

    def packed(self, part: str) -> bytes | None:
        """The ids of a part, encoded anew."""
        if _PLAIN.fullmatch(part):
            # of plain ASCII characters only the space is written as another one
            written = part.replace(" ", self.space) if part.isascii() else part.encode().decode("latin-1").translate(self.written)
            return array("I", map(_ID, self.model.tokenize(written))).tobytes()
        if part.strip(" \n") and (part.removeprefix(" ")[0].isspace() or part[-1].isspace()):
            return None
        return self.whole(part)

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed unsigned 32-bit numbers."""
        if any(token in text for token in self.added):  # texts are cut at these first
            return self.whole(text)
        try:
            return b"".join(map(self.__getitem__, _SPLIT.findall(text)))
        except TypeError:  # a word without an entry
            return self.whole(text)


_WORDS: dict[str, WordIds] = {}


def word_ids(tokenizer: str) -> WordIds:
    """The words of a tokenizer, given as the text of its JSON file; kept per process."""
    if tokenizer not in _WORDS:
        _WORDS.clear()
        _WORDS[tokenizer] = WordIds(tokenizer)
    return _WORDS[tokenizer]


# ---- the coder ----


class Frequencies:
    """A static table: counts scaled to sum to 2^PRECISION, at least 1 for every id that occurs."""

    def __init__(self, ids: np.ndarray, scaled: np.ndarray):
        self.ids, self.scaled = ids, scaled
        size = int(ids.max(initial=0)) + 1
        self.of = np.zeros(size, np.uint64)
        self.of[ids] = scaled
        self.below = np.cumsum(self.of) - self.of
        self.slots = np.repeat(np.arange(size, dtype=np.uint32), self.of.astype(np.int64))

    @classmethod
    def scale(cls, ids: np.ndarray, counts: np.ndarray) -> Frequencies:
        room = (1 << PRECISION) - len(ids)
        share = counts.astype(object) * room // max(1, int(counts.sum())) if len(ids) else counts
        scaled = share.astype(np.int64) + 1
        if len(ids):
            scaled[np.argmax(counts)] += (1 << PRECISION) - scaled.sum()
        return cls(ids, scaled)


def pack(ids: np.ndarray, table: Frequencies) -> tuple[bytes, bytes]:
    """Compress ids; returns the data and its checkpoints (place in the data, then all states)."""
    state = np.full(LANES, LOWEST)
    words, marks, written = [], [], 0
    places = ids.astype(np.intp)
    often, below = table.of.take(places), table.below.take(places)
    limit, rest = often << np.uint64(63 - PRECISION), np.uint64(1 << PRECISION) - often
    for step in range(-(-len(ids) // LANES) - 1, -1, -1):
        part = slice(step * LANES, (step + 1) * LANES)
        own = state[: len(often[part])]
        full = np.flatnonzero(own >= limit[part])
        high = own.take(full)
        words.append(high.astype(np.uint32))
        written += len(full)
        own[full] = high >> np.uint64(32)
        own += own // often[part] * rest[part]  # the quotient moves up by PRECISION bits, the remainder stays
        own += below[part]
        if step % CHECKPOINT_STEPS == 0:
            marks.append((written, state.copy()))
    packed = b"".join([np.uint64(written - place).tobytes() + states.tobytes() for place, states in reversed(marks)])
    return b"".join([w.tobytes() for w in reversed(words)]), packed


def unpack(data: bytes, marks: bytes, n: int, table: Frequencies, start: int = 0, count: int | None = None) -> np.ndarray:
    """The ids from checkpoint ``start`` on, through ``count`` checkpoints or to the end."""
    words = np.frombuffer(data, np.uint32)
    size = 8 * (LANES + 1)
    mark = np.frombuffer(marks, np.uint64, LANES + 1, start * size) if n else np.zeros(LANES + 1, np.uint64)
    at, state = int(mark[0]), mark[1:].copy()
    first = start * CHECKPOINT_STEPS * LANES
    last = n if count is None else min(n, first + count * CHECKPOINT_STEPS * LANES)
    out = np.empty(max(0, last - first), np.uint32)
    mask = np.uint64((1 << PRECISION) - 1)
    for low in range(0, len(out), LANES):
        own = state[: min(LANES, len(out) - low)]
        slot = own & mask
        found = table.slots.take(slot.view(np.int64))
        out[low : low + len(own)] = found
        found = found.astype(np.intp)
        own >>= np.uint64(PRECISION)
        own *= table.of.take(found)
        own += slot
        own -= table.below.take(found)
        empty = np.flatnonzero(own < LOWEST)
        own[empty] = own.take(empty) << np.uint64(32) | words[at : at + len(empty)]
        at += len(empty)
    return out


# ---- files ----

_BLOCK = "part long, before long, doc_ids array<long>, sizes array<long>, {}"


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode ``docs(doc_id, text)`` and write the ids to ``path`` in ascending doc_id order.

    ``tokenizer`` is the text of a tokenizers JSON file. ``end_id`` follows the
    ids of each document; a null or empty text has only that. Null doc_ids come
    first; rows that repeat a doc_id are written one after the other. The files
    of an earlier run at ``path`` are an error. Other columns are ignored.
    """
    own = Workspace(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, before = word_ids(tokenizer), TaskContext.get().partitionId(), 0
        end = np.uint32(end_id).tobytes()
        names, ids = [], []

        def block() -> pa.RecordBatch:
            sizes = [len(x) // 4 for x in ids]
            packed = np.frombuffer(b"".join(ids), np.uint32)
            packed = packed.astype(np.uint16) if narrow else packed
            return pa.RecordBatch.from_pylist([{"part": part, "before": before, "doc_ids": names, "sizes": sizes, "ids": packed.tobytes()}], schema)

        schema = pa.schema([("part", pa.int64()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("ids", pa.binary())])
        held = 0
        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                names.append(name)
                ids.append(words.encode(text.as_py() or "") + end)
                held += len(ids[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    before += held
                    names, ids, held = [], [], 0
        if names:
            yield block()

    narrow = max(end_id + 1, Tokenizer.from_str(tokenizer).get_vocab_size()) <= 1 << 16
    kind = np.uint16 if narrow else np.uint32
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokens = own.write(ordered.mapInArrow(encode, _BLOCK.format("ids binary")), "ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                new = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(total))
                new[: len(total)] += total
                total = new
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])

    # one row per id of the vocabulary, whatever the size of the corpus
    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toArrow()
    table = Frequencies.scale(counts["id"].to_numpy(), counts["n"].to_numpy())
    spark = docs.sparkSession
    rows = pa.table({"id": table.ids, "frequency": table.scaled.astype(np.int64)})
    spark.createDataFrame(rows).coalesce(1).write.parquet(posixpath.join(path, "frequencies"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, ids in enumerate(batch["ids"]):
                plain = np.frombuffer(ids.as_buffer(), kind).astype(np.uint32)
                data, marks = pack(plain, table)
                new = [pa.array([x], t) for x, t in ((data, pa.binary()), (marks, pa.binary()), (zlib.crc32(plain.tobytes()), pa.int64()))]
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays([*(row[c] for c in ("part", "before", "doc_ids", "sizes")), *new], ["part", "before", "doc_ids", "sizes", "data", "checkpoints", "crc32"])

    packed = tokens.mapInArrow(compress, _BLOCK.format("data binary, checkpoints binary, crc32 long"))
    packed.write.option("compression", "none").parquet(posixpath.join(path, "blocks"))
    own.release()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` for every document of the files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` is packed as
    little-endian unsigned 32-bit numbers. A block whose checksum differs is an
    error.
    """
    rows = spark.read.schema("id long, frequency long").parquet(posixpath.join(path, "frequencies")).orderBy("id").toArrow()
    ids, scaled = rows["id"].to_numpy(), rows["frequency"].to_numpy()
    kinds = _BLOCK.format("data binary, checkpoints binary, crc32 long")
    blocks = spark.read.schema(kinds).parquet(posixpath.join(path, "blocks"))
    # one row per written partition
    parts = blocks.groupBy("part").agg(F.max(F.col("before") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    starts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Frequencies(ids, scaled)
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, names, sizes, data, marks, crc, start = (c[row].as_py() for c in batch.columns)
                ends = np.cumsum(sizes)
                plain = unpack(data, marks, int(ends[-1]), table)
                if zlib.crc32(plain.tobytes()) != crc:
                    raise ValueError("damaged block at id {} of part {}".format(before, part))
                offsets = np.append(0, 4 * ends)
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(plain)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(start + before + offsets[:-1] // 4), packed.cast(pa.binary())], ["doc_id", "start", "ids"]
                )

    return blocks.join(starts, "part").select(*blocks.columns, "start").mapInArrow(expand, "doc_id long, start long, ids binary")

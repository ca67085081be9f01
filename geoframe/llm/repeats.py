"""Removal of long passages that occur more than once, found by recompression.

Every word starts as a symbol. In each round a fixed random bit per symbol says
whether it is a left or a right one, and each left symbol followed by a right
one becomes a new symbol, named by a hash of the two. The rule looks at nothing
but the two symbols, so all tasks give equal text equal names without talking
to each other, and a repeated passage is cut into the same symbols wherever it
stands, but for a few words at its ends. (A run of one symbol has no left-right
pair and stays as it is: a name for whole runs would differ where a window's
edge cuts a run.)

After three rounds a symbol covers one to eight words, and symbols that start at
least seven words inside a window of 35 depend on the window alone. So:

1. each window is represented by the longest such symbol in it, its *anchor*,
   and the anchors of the whole corpus are counted;
2. windows whose anchor occurs once are unique; all others are compared by the
   hash of their 35 words, again over the whole corpus;
3. words covered by a window that starts anywhere else are removed.

The first step settles unique text with one key for about ten words. Texts that
are equal throughout are handled once, with the number of their copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoframe.llm.keycounts import CHUNK_KEYS, chunk_id, levels_of, with_key_levels
from geoframe.llm.words import SPACED, hash_words, mix, text_bytes, windows
from geoframe.session import Workspace

WINDOW = 35
ROUNDS = 3
MARGIN = (1 << ROUNDS) - 1  # words at a window's end whose symbols may depend on text outside it
REACH = WINDOW - 2 * MARGIN - (1 << ROUNDS) + 1  # starts of symbols that surely end inside


def recompress(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word the weight of the symbol that starts there, 0 where none does.

    The top four bits of a weight are the symbol's length in words, the others
    its name. Symbols never cross from one text into the next.
    """
    name, start = hashes.copy(), np.arange(len(hashes))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for turn in range(ROUNDS):
        right = (mix(name + np.uint64(turn)) >> np.uint64(63)).astype(bool)
        joined = np.flatnonzero(~right[:-1] & right[1:] & (text[:-1] == text[1:]))
        name[joined] = mix(name[joined] * np.uint64(3) + mix(name[joined + 1]))
        keep = np.ones(len(name), bool)
        keep[joined + 1] = False
        name, start, text = name[keep], start[keep], text[keep]
    ends = np.append(start[1:], len(hashes))
    weights = np.zeros(len(hashes), np.uint64)
    weights[start] = ((ends - start).astype(np.uint64) << np.uint64(60)) | (name >> np.uint64(4))
    return weights


def _slide(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The best of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = best(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return best(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For one text: the anchor of each window, and the positions of all anchors, every occurrence once."""
    inner = weights[MARGIN : len(weights) - WINDOW + MARGIN + REACH]
    of_window = _slide(inner, REACH, np.maximum)
    padded = np.concatenate([np.full(REACH - 1, ~np.uint64(0)), of_window, np.full(REACH - 1, ~np.uint64(0))])
    return of_window, MARGIN + np.flatnonzero(_slide(padded, REACH, np.minimum) == inner)


def text_name(text: str | None) -> int:
    """A signed 64-bit name for a whole text."""
    return int.from_bytes(hashlib.blake2b((text or "").encode(), digest_size=8).digest(), "little", signed=True)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number, word hashes and symbol weights of the texts that have a window."""
    for block in hash_words(batch["text"], SPACED):
        if not len(block.hashes):
            continue
        weights = recompress(block.hashes, block.bounds)
        for i in np.flatnonzero(np.diff(block.bounds) >= WINDOW).tolist():
            a, b = block.bounds[i], block.bounds[i + 1]
            yield block.first + i, block.hashes[a:b], weights[a:b]


def _packed(found: Iterator[tuple[dict, np.ndarray]], fields: list[tuple[str, pa.DataType]]) -> Iterator[pa.RecordBatch]:
    """Chunks of keys, with a list of (fields..., n keys) for the texts they come from."""
    schema = pa.schema([("chunk", pa.int64()), ("texts", pa.list_(pa.struct([*fields, ("n", pa.int64())]))), ("keys", pa.binary())])

    def row(texts: list, keys: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"chunk": chunk_id(), "texts": texts, "keys": b"".join(keys)}], schema=schema)

    texts, keys, held = [], [], 0
    for about, own in found:
        texts.append(about | {"n": len(own)})
        keys.append(own.tobytes())
        held += len(own)
        if held >= CHUNK_KEYS:
            yield row(texts, keys)
            texts, keys, held = [], [], 0
    if texts:
        yield row(texts, keys)


def _anchor_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[tuple[dict, np.ndarray]]:
        for batch in batches:
            for i, _, weights in _texts(batch):
                yield {"name": text_name(batch["text"][i].as_py())}, weights[anchors(weights)[1]]

    yield from _packed(found(), [("name", pa.int64())])


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text with anchors that occur elsewhere: its name and those anchors."""
    for batch in batches:
        for texts, packed, levels in zip(batch["texts"].to_pylist(), batch["keys"], batch["levels"], strict=True):
            keys = np.frombuffer(packed.as_buffer(), np.uint64)
            level, at, out = levels_of(keys, levels), 0, {}
            for text in texts:
                own, shared = keys[at : at + text["n"]], level[at : at + text["n"]] > 0
                if shared.any():
                    out[text["name"]] = np.unique(own[shared]).tobytes()
                at += text["n"]
            yield pa.RecordBatch.from_arrays([pa.array(list(out), pa.int64()), pa.array(list(out.values()), pa.binary())], ["name", "anchors"])


def _window_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows whose anchor occurs elsewhere; twice for a text that has copies."""

    def found() -> Iterator[tuple[dict, np.ndarray]]:
        for batch in batches:
            for i, hashes, weights in _texts(batch):
                of_window, _ = anchors(weights)
                starts = np.flatnonzero(np.isin(of_window, np.frombuffer(batch["anchors"][i].as_buffer(), np.uint64)))
                if not len(starts):
                    continue
                keys = windows(hashes, WINDOW)[starts]
                runs = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
                about = {"name": batch["name"][i].as_py(), "copied": batch["copies"][i].as_py() > 1, "first": starts[runs].tolist(), "length": np.diff(np.append(runs, len(starts))).tolist()}
                yield about, keys

    yield from _packed(found(), [("name", pa.int64()), ("copied", pa.bool_()), ("first", pa.list_(pa.int64())), ("length", pa.list_(pa.int64()))])


def _removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word ranges to remove from each text: the union of its repeated windows."""
    for batch in batches:
        for texts, packed, levels in zip(batch["texts"].to_pylist(), batch["keys"], batch["levels"], strict=True):
            level, at = levels_of(np.frombuffer(packed.as_buffer(), np.uint64), levels), 0
            names, first, last = [], [], []
            for text in texts:
                starts = np.concatenate([np.arange(a, a + n) for a, n in zip(text["first"], text["length"], strict=True)])
                if not text["copied"]:
                    starts = starts[level[at : at + text["n"]] > 0]
                at += text["n"]
                if len(starts):
                    new = np.flatnonzero(np.diff(starts, prepend=starts[0] - WINDOW - 1) > WINDOW)
                    names.append(text["name"])
                    first.append(starts[new].tolist())
                    last.append((starts[np.append(new[1:], len(starts)) - 1] + WINDOW).tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array(first, pa.list_(pa.int64())), pa.array(last, pa.list_(pa.int64()))], ["name", "first", "last"]
            )


def _named(docs: DataFrame) -> DataFrame:
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pa.array([text_name(t) for t in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, names], [*batch.schema.names, "name"])

    return docs.mapInArrow(name, "doc_id long, text string, name long")


def repeated_word_ranges(docs: DataFrame) -> DataFrame:
    """``name, first, last``: for texts with repeated passages, the word ranges those cover.

    ``name`` is ``text_name`` of the text; ``last`` is exclusive.
    """
    own = Workspace(docs.sparkSession)
    chunks = own.write(docs.select("text").mapInArrow(_anchor_chunks, "chunk long, texts array<struct<name:long,n:long>>, keys binary"), "anchors")
    copies = chunks.select(F.explode("texts.name").alias("name")).groupBy("name").agg(F.count("*").alias("copies"))
    shared = with_key_levels(chunks).mapInArrow(_shared_anchors, "name long, anchors binary")
    # equal texts have equal anchors, so any copy's row will do
    wanted = own.write(shared.groupBy("name").agg(F.first("anchors").alias("anchors")).join(copies, "name"), "wanted")
    own.drop(chunks)
    texts = _named(docs).join(wanted.select("name"), "name", "left_semi").groupBy("name").agg(F.first("text").alias("text"))
    candidates = own.write(
        texts.join(wanted, "name").mapInArrow(
            _window_chunks, "chunk long, texts array<struct<name:long,copied:boolean,first:array<long>,length:array<long>,n:long>>, keys binary"
        ),
        "windows",
    )
    own.drop(wanted)
    removals = own.write(with_key_levels(candidates).mapInArrow(_removals, "name long, first array<long>, last array<long>"), "removals")
    own.drop(candidates)
    return removals


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs(doc_id, text)``.

    Words are runs without ASCII white space. A word goes when some window of 35
    consecutive words that covers it also starts anywhere else, in the same text
    or another; every copy goes. ``kept`` is the text of the other words, joined
    by single spaces. Null and empty texts have no words. Rows are independent of
    their doc_id, which may be null or repeated; two rows with one text are two
    occurrences. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = repeated_word_ranges(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            n_words, n_removed, kept = [], [], []
            for i, (first, last) in enumerate(zip(batch["first"].to_pylist(), batch["last"].to_pylist(), strict=True)):
                words = data[offsets[i] : offsets[i + 1]].tobytes().split()
                n_words.append(len(words))
                for a, b in zip(reversed(first or []), reversed(last or []), strict=True):
                    del words[a:b]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    joined = _named(docs).join(ranges, "name", "left").select("doc_id", "text", "first", "last")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")

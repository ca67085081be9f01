"""SentencePiece BPE encoding and decoding through a table of prefixes.

For every prefix of a text there is exactly one token its encoding can end
with: a piece that matches there and may stand after the last token of the
prefix before it. An automaton lists the pieces that end at each character, and
a test on pairs of pieces says which may be neighbours. The table therefore
fills from left to right without ever merging the text itself, and the ids are
read from it backwards. Work grows with the length of the text alone.

No piece continues a word after a space marker, and most models have no piece
that joins letters with punctuation or letters of another script. Encoding starts
anew at each such border, and each worker remembers the ids of the words between
them.
"""

from __future__ import annotations

import codecs
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
REMEMBERED = 200_000  # words kept in a worker's memory, about 400 bytes each; all are dropped when it is full
_END = float("inf")


class Word(NamedTuple):
    """A part of a text that is encoded on its own."""

    ids: tuple[int, ...]
    written: str  # the ids with commas between them
    decoded: bytes  # what the ids stand for, with the space before the word

# each byte that is not part of a character decodes to a replacement sign of its own
codecs.register_error("sign_per_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class PieceTable:
    """Encoder and decoder of one model of kind BPE with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.names = [library.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.rank = {self.names[i]: -library.get_score(i) for i in plain}
        self.id_of = {self.names[i]: i for i in plain}
        self.byte_ids = [library.piece_to_id("<0x{:02X}>".format(b)) for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        self.halves: dict[str, tuple[str, str] | None] = {}
        for piece in self.rank:
            symbols, last = self._merge(piece)
            if len(symbols) == 1:  # others are never the result of merging
                self.halves[piece] = last
                self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.starts_anew = all(SPACE not in p.lstrip(SPACE) for p in self.rank)
        self.borders = _borders(self.rank)
        # when each piece has a later rank than its halves, merges happen in rank order
        self.ordered = {p for p, h in self.halves.items() if h is None or all(len(x) == 1 or self.rank[x] < self.rank[p] for x in h)}
        self.pairs: dict[str, dict[str, bool]] = defaultdict(dict)
        self.n_pairs = 0
        self.words = _Words(self)
        self.written = list(map(str, ids))
        self.bytes_of = [self.names[i].replace(SPACE, " ").encode() if self.names[i] in self.id_of else b"" for i in ids]
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        self.bytes_of[library.unk_id()] = " ⁇ ".encode()
        self.spaced = {i for i in plain if self.names[i].startswith(SPACE)}

    def _merge(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """Plain merging of a short text, best rank first and leftmost among equals; used on pieces only."""
        symbols, last = list(text), None
        while len(symbols) > 1:
            ranks = [self.rank.get(a + b, _END) for a, b in zip(symbols[:-1], symbols[1:], strict=True)]
            best = min(ranks)
            if best == _END:
                break
            at = ranks.index(best)
            last = symbols[at], symbols[at + 1]
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols, last

    def may_follow(self, left: str, right: str) -> bool:
        """Whether the encoding of ``left + right`` is just these two pieces; remembered in ``pairs``."""
        if self.n_pairs > 2 * REMEMBERED:
            self.pairs.clear()
            self.n_pairs = 0
        self.n_pairs += 1
        known = self.pairs[left][right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        """Follow the symbols at the border while both pieces grow: none may merge across it."""
        inner, outer = [left], [right]
        while (half := self.halves[inner[-1]]) is not None:
            inner.append(half[1])
        while (half := self.halves[outer[-1]]) is not None:
            outer.append(half[0])
        if not (self.ordered.issuperset(inner) and self.ordered.issuperset(outer)):
            return self._merge(left + right)[0] == [left, right]
        a, b = len(inner) - 1, len(outer) - 1
        while True:
            across = self.rank.get(inner[a] + outer[b], _END)
            grow_a = self.rank[inner[a - 1]] if a else _END
            grow_b = self.rank[outer[b - 1]] if b else _END
            if across < grow_a and across <= grow_b:
                return False
            if not a and not b:
                return True
            if grow_a <= grow_b:
                a -= 1
            else:
                b -= 1

    def encode_symbols(self, text: str) -> tuple[int, ...]:
        """Ids of a text in which spaces are already markers."""
        # the token that ends at each character, if that is a piece; the last entry stands for the empty prefix
        ends: list[str | None] = [None] * (len(text) + 1)
        pairs = self.pairs
        for last, (piece, length) in self.automaton.iter(text):
            if ends[last] is None:
                before = ends[last - length]
                if before is not None:
                    known = pairs[before].get(piece)
                    if not (self.may_follow(before, piece) if known is None else known):
                        continue
                ends[last] = piece
        ids: list[int] = []
        at = len(text) - 1
        while at >= 0:
            piece = ends[at] or text[at]  # a character without a piece stands alone
            known = self.id_of.get(piece)
            if known is not None:
                ids.append(known)
            else:
                ids.extend([self.byte_ids[b] for b in reversed(piece.encode())])
            at -= len(piece)
        ids.reverse()
        return tuple(ids)

    def word(self, symbols: str) -> Word:
        """Encode a text in which spaces are already markers, and decode it again."""
        ids = self.encode_symbols(symbols)
        return Word(ids, ",".join(map(self.written.__getitem__, ids)), b"".join(map(self.bytes_of.__getitem__, ids)))

    def split(self, text: str) -> list[Word]:
        """The words of a text; their ids in a row are its encoding."""
        if not text:
            return []
        if not self.starts_anew:
            return [self.word(SPACE + text.replace(" ", SPACE))]
        return list(map(self.words.__getitem__, self.borders.findall(" " + text.replace(SPACE, " "))))

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        return [i for word in self.split(text) for i in word.ids]

    def join(self, words: list[Word]) -> str:
        """The text that the ids of ``words`` decode to."""
        text = b"".join([word.decoded for word in words]).decode("utf-8", "sign_per_byte")
        return text[1:] if self._starts_with_space(i for word in words for i in word.ids) else text

    def _starts_with_space(self, ids: Iterable[int]) -> bool:
        """Whether the first id that stands for any text has a space that encoding put there."""
        return next((i for i in ids if self.bytes_of[i]), None) in self.spaced

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space that encoding puts first."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "sign_per_byte")
        return text[1:] if self._starts_with_space(ids) else text


class _Words(dict):
    """Words by their text, with the spaces before them."""

    def __init__(self, table: PieceTable):
        self.table = table

    def __missing__(self, text: str) -> Word:
        word = self.table.word(text.replace(" ", SPACE))
        if len(text) <= 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = word
        return word


def _borders(pieces: Iterable[str]) -> re.Pattern[str]:
    """Finds the parts of a text that no piece crosses: characters that pieces join, with the spaces before them."""
    group: dict[str, set[str]] = {}
    for piece in pieces:
        joined = set(piece.replace(SPACE, ""))
        known = {id(group[c]): group[c] for c in joined if c in group}.values()
        if not any(joined <= other for other in known):
            joined = joined.union(*known)
            group.update(dict.fromkeys(joined, joined))
    groups = {id(g): "".join(map(re.escape, sorted(g))) for g in group.values() if len(g) > 1}.values()
    kinds = ["[{}]+".format(g) for g in sorted(groups, key=len, reverse=True)]
    return re.compile(" *(?:{})| +".format("|".join([*kinds, "[^ {}]+".format("".join(groups))])))


_TABLES: dict[bytes, PieceTable] = {}


def piece_table(model: bytes) -> PieceTable:
    """The table of a model, built once per process."""
    if model not in _TABLES:
        _TABLES.clear()
        _TABLES[model] = PieceTable(model)
    return _TABLES[model]


def read_model(path: str) -> bytes:
    """The bytes of a model file, which travel with the tasks: executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches: ids as Python numbers take ten times the room of their text."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``ids array<int>`` to ``docs``: the encoding of ``text``, without begin and end ids.

    A null or empty text has no ids. All other columns stay; a column called
    ``ids`` is replaced.
    """
    docs = docs.select(*(F.col("`{}`".format(c)) for c in docs.columns if c.lower() != "ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for batch in small_batches(batches):
            ids = [table.encode(t or "") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.list_(pa.int32()))], [*batch.schema.names, "ids"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode ``docs`` in one pass: ``written_ids`` (with commas between), ``n_tokens`` and ``decoded``.

    Equals ``encode`` followed by ``decode``, without passing the ids on as
    numbers. A null or empty text has no ids. All other columns stay; columns
    with the new names are replaced.
    """
    added = {"n_tokens": T.LongType(), "written_ids": T.StringType(), "decoded": T.StringType()}
    docs = docs.select(*(F.col("`{}`".format(c)) for c in docs.columns if c.lower() not in added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for batch in small_batches(batches):
            texts = [table.split(t or "") for t in batch["text"].to_pylist()]
            columns = [
                pa.array([sum([len(w.ids) for w in words]) for words in texts], pa.int64()),
                pa.array([",".join([w.written for w in words]) for words in texts], pa.string()),
                pa.array([table.join(words) for words in texts], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    return docs.mapInArrow(run, T.StructType([*docs.schema, *(T.StructField(*field) for field in added.items())]))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to ``encoded``; null ids decode to an empty text."""
    encoded = encoded.select(*(F.col("`{}`".format(c)) for c in encoded.columns if c.lower() != "decoded"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for batch in small_batches(batches):
            ids = batch["ids"].cast(pa.list_(pa.int32()))
            ends = np.cumsum(np.diff(ids.offsets.to_numpy())) if len(ids) else []
            flat, texts, at = ids.flatten().to_pylist(), [], 0
            for end in ends:
                texts.append(table.decode(flat[at:end]))
                at = end
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))

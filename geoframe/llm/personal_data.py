"""Personal data in documents, plain and disguised, with exact source positions.

Plain e-mail addresses, IP addresses, card and phone numbers are found by their
patterns. A text with signs of disguise is then rewritten by a transducer: a
list of rules turns look-alike letters into ASCII, spelled digits into digits
and forms such as "(at)" and "dot" into their signs, and notes for each character it
writes which source characters it stands for. The same patterns run on the
rewritten text, and what they find is mapped back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a run of digits that fails fails from each of its digits, so only its first one is tried
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _luhn(digits: str) -> bool:
    """Card numbers end with a digit that makes this sum a multiple of ten."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind; matches that fail a kind's test are dropped."""
    found = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            found.append(Span(start, 0, done))
        at = text.find("@", match.end() if match else at + 1)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(Span(m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append(Span(m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c in "0123456789" for c in m[0]) <= 15:
            found.append(Span(m.start(), 3, m.end()))
    return sorted(found)


# ---- disguises ----

# Cyrillic, Greek and other letters that look like the ASCII letter beside them
LOOK_ALIKES = {
    "а": "a", "А": "A", "В": "B", "с": "c", "С": "C", "ԁ": "d", "е": "e", "Е": "E", "һ": "h", "Н": "H",
    "і": "i", "І": "I", "ј": "j", "Ј": "J", "К": "K", "ӏ": "l", "М": "M", "о": "o", "О": "O", "р": "p",
    "Р": "P", "ԛ": "q", "ѕ": "s", "Ѕ": "S", "Т": "T", "ԝ": "w", "х": "x", "Х": "X", "у": "y", "У": "Y",
    "α": "a", "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "ι": "i", "Ι": "I", "Κ": "K", "Μ": "M",
    "ν": "v", "Ν": "N", "ο": "o", "Ο": "O", "ρ": "p", "Ρ": "P", "Τ": "T", "Χ": "X", "Υ": "Y", "ı": "i",
}
# digits as English, German, French and Spanish spell them
DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "zwo": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
_DIGIT = "(?:{})".format("|".join(sorted(DIGIT_WORDS, key=len, reverse=True)))
_DOT = "(?:dot|punkt|point|punto)"
_NAME = "[A-Za-z0-9-]+"
# last parts of addresses that spelled-out ones must have, since "at" and "dot" are plain words too: countries, then others
_COUNTRIES = """ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg
ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi gl gm gn gp gq
gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt
lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl
pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to
tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw"""
_GENERIC = """com org net edu gov mil int info biz name pro aero asia cat coop jobs mobi museum post tel travel academy agency app art
bank berlin bio blog business cafe capital care center chat church city cloud club codes community company consulting cool design dev
digital earth education email energy engineering events expert finance foundation fun fund games global gmbh green group health help
host house icu inc institute international law legal life link live llc london ltd management marketing media money network news ngo
nyc one online page paris partners photography photos plus press productions school science services shop site social software
solutions space store studio support systems team tech technology today tools top training university video vip website wiki work
works world xyz zone"""
_LAST = "(?:{})".format("|".join((_COUNTRIES + " " + _GENERIC).split()))
# "at the dot in the middle" is no address: many endings are words
_PROSE = r"(?:the|an?|this|that|each|every|any|my|your|his|her|its|our|their)[ \t]+dot[ \t]+(?!(?:com|org|net)\b)"
_OPEN, _SHUT = r"[ \t]*[\[({<][ \t]*", r"[ \t]*[\])}>][ \t]*"
_RULES = re.compile(
    "|".join([
        r"(?P<digits>\b(?:plus[ -]+)?{0}(?:[ -]+{0}){{2,}}\b)".format(_DIGIT),
        r"(?P<at>{0}(?:at|@|arroba){1}|[ \t]+at[ \t]+(?!{4})(?={2}(?:[ \t]+dot[ \t]+{2})*[ \t]+dot[ \t]+{3}\b))".format(_OPEN, _SHUT, _NAME, _LAST, _PROSE),
        r"(?P<dot>{0}(?:{1}|\.){2}|(?<=[A-Za-z0-9])[ \t]+dot[ \t]+(?=[A-Za-z0-9]))".format(_OPEN, _DOT, _SHUT),
        r"(?P<other>[^\x00-\x7f])",
    ]),
    re.IGNORECASE,
)
_WORD = re.compile("plus|" + _DIGIT, re.IGNORECASE)
_BRACKETED = re.compile(r"[\[({{<][ \t]*(?:at|@|arroba|\.|{0})[ \t]*[\])}}>]".format(_DOT), re.IGNORECASE)
# words that a text must hold for the rules on words to matter ("un" is an article too, and no number is all ones)
_SIGNAL_WORDS = (DIGIT_WORDS.keys() - {"un"}) | {"dot"}
_HIDDEN = "­​‌‍⁠﻿"  # characters that are not seen


def _plain_character(c: str) -> str:
    """The ASCII character that c stands for, if any; hidden characters vanish."""
    if c in _HIDDEN:
        return ""
    like = LOOK_ALIKES.get(c) or unicodedata.normalize("NFKC", c)
    return like if len(like) == 1 and like.isascii() else c


_FOLDED = {0xAD: ""} | {i: _plain_character(chr(i)) for i in range(256, 0x20000)}
_CHANGED = re.compile("[{}]".format("".join(re.escape(chr(i)) for i, c in _FOLDED.items() if c != chr(i))))


def may_hide(text: str) -> bool:
    """A quick test that only texts without any sign of disguise fail."""
    if _BRACKETED.search(text) or "\xad" in text:
        return True
    if not _SIGNAL_WORDS.isdisjoint(text.lower().replace("-", " ").split()):
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _CHANGED.search(text) is not None
    return False


def rewrite(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and for each of its characters where its source starts and ends."""
    written, starts, ends, at = [], [], [], 0

    def put(new: str, start: int, end: int) -> None:
        written.append(new)
        starts.extend([start] * len(new))
        ends.extend([end] * len(new))

    def copy(start: int, end: int) -> None:
        written.append(text[start:end])
        starts.extend(range(start, end))
        ends.extend(range(start + 1, end + 1))

    for m in _RULES.finditer(text):
        copy(at, m.start())
        at = m.end()
        if m.lastgroup == "digits":
            for word in _WORD.finditer(text, m.start(), m.end()):
                put("+" if word[0].lower() == "plus" else DIGIT_WORDS[word[0].lower()], word.start(), word.end())
        elif m.lastgroup == "other":
            put(_FOLDED.get(ord(m[0]), m[0]), m.start(), at)
        else:
            put("@" if m.lastgroup == "at" else ".", m.start(), at)
    copy(at, len(text))
    return "".join(written), starts, ends


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Spans that only the rewritten text shows in full; none lies inside a plain span of its kind."""
    if not may_hide(text):
        return []
    new, starts, ends = rewrite(text)
    if new != text and not text.isascii():  # look-alikes may hide the words of other rules
        again, inner_starts, inner_ends = rewrite(new)
        new, starts, ends = again, [starts[i] for i in inner_starts], [ends[i - 1] for i in inner_ends]
    found = (Span(starts[s.start], s.kind, ends[s.end - 1]) for s in plain_spans(new))
    return [s for s in found if not any(s.kind == p.kind and p.start <= s.start and s.end <= p.end for p in plain)]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, found`` for every row of ``docs(doc_id, text)``.

    ``found`` lists (kind, start, end, disguised) by start, then by kind in the
    order of KINDS; positions count code points, ``end`` is exclusive. Null and
    empty texts have none. Rows are independent of each other; doc_ids may be
    null or repeated. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                plain = plain_spans(text)
                spans = [(s, False) for s in plain] + [(s, True) for s in disguised_spans(text, plain)]
                rows.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "disguised": d} for s, d in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "found"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, found array<struct<kind:string,start:long,end:long,disguised:boolean>>")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

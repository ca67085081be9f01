"""Token counts, periodic runs and importance resampling against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoframe.llm import periodic_runs, queries, resampling, token_counts


def test_token_counts_equal_library(docs, odd_docs, no_docs):
    text = queries.byte_tokenizer()
    library = Tokenizer.from_str(text)
    for source in (docs, odd_docs, no_docs):
        counted = token_counts.count_tokens(source, text, limit=40)
        assert counted.columns == [*source.columns, "n_tokens", "n_bytes", "over_limit"]
        rows = counted.collect()
        assert len(rows) == source.count()
        for row in rows:
            n = len(library.encode(row["text"] or "", add_special_tokens=False).ids)
            assert (row["n_tokens"], row["n_bytes"], row["over_limit"]) == (n, len((row["text"] or "").encode()), n > 40)


def test_cut_texts_keep_their_number_of_tokens():
    text = queries.byte_tokenizer()
    library = Tokenizer.from_str(text)
    assert token_counts.can_cut(text)
    rng = random.Random(8)
    pieces = ["a", "the", "'s", " ", "  ", "\n", "\t", "\xa0", " ", "é", "é", "12", "_", "!?", "中文", "<|endoftext|>", "<|end", "😀", "\r\n"]
    for _ in range(3000):
        mixture = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 60)))
        cut = list(token_counts.parts(mixture, rng.randint(1, 9)))
        assert "".join(cut) == mixture
        assert sum(len(library.encode(part, add_special_tokens=False).ids) for part in cut) == len(library.encode(mixture, add_special_tokens=False).ids)


def plain_runs(words, min_length, min_repeats):
    """Every period tried at every place."""
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(all(run[i] == run[i + d] for i in range(len(run) - d)) for d in range(1, period))
            if len(run) >= max(min_length, min_repeats * period) and not smaller:
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found)


def test_runs_equal_plain_search():
    rng = random.Random(3)
    for _ in range(2000):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 50))]
        if words and rng.random() < 0.5:
            at, period = rng.randrange(len(words)), rng.randint(1, 7)
            words[at:] = [words[at + i % min(period, len(words) - at)] for i in range(len(words) - at)]
        for limits in ((6, 4), (2, 2), (20, 3)):
            assert periodic_runs.periodic_runs(np.array(words, np.int64), *limits) == plain_runs(words, *limits)


def test_runs_of_documents(spark, odd_docs, no_docs):
    # made-up texts that loop, with another text between them and runs at both ends
    rows = [(20, "a b c " * 5 + "a end"), (21, "x  y\nz"), (22, "end x x x x x x"), (23, "x x x x x x y y y y y y y"), (24, "a b " * 4 + "a a a a a a")]
    for source in (spark.createDataFrame(rows, "doc_id long, text string"), odd_docs, no_docs):
        found = periodic_runs.find_periodic_runs(source).collect()
        assert len(found) == source.count()
        for row in found:
            words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
            want = plain_runs(words, 6, 4) if len(words) < 1000 else [(0, 60_000, 977)]
            gone = {i for start, length, period in want for i in range(start + period, start + length)}
            assert row["n_words"] == len(words) and [tuple(r) for r in row["runs"]] == want
            assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def plain_draw(docs, target, percent, min_words, seed):
    """Counts, weights and a full sort in one process."""

    def features(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return [*words, *map(" ".join, zip(words[:-1], words[1:], strict=True))]

    def buckets(text):
        return [crc32(f.encode()) % 10_000 for f in features(text)]

    corpus, wanted = Counter(b for _, text in docs for b in buckets(text)), Counter(b for text in target for b in buckets(text))
    s, t = corpus.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in range(10_000)}
    rows = []
    for doc_id, text in docs:
        found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256("{}:{}".format(seed, "" if doc_id is None else doc_id).encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= 2 * min_words - 1), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = able[: percent * len(able) // 100]
    left = Counter(rows) - Counter(drawn)
    return Counter([*((*r, i) for i, r in enumerate(drawn, 1)), *((*r, None) for r in left.elements())])


@pytest.mark.parametrize("few", [1000, 3])
def test_draw_equals_full_sort(spark, docs, odd_docs, no_docs, small, monkeypatch, few):
    monkeypatch.setattr(resampling, "FEW_KEYS", few)
    target = queries.table(spark, small, "benchmark")
    texts = [r["text"] for r in target.collect()]
    for source, percent, words in ((docs.repartition(5), 25, 20), (odd_docs, 60, 1), (no_docs, 25, 20), (docs.limit(40), 100, 20)):
        source = source.cache()
        drawn = resampling.resample(source, target, percent, words)
        rows = [(r["doc_id"], r["text"]) for r in source.collect()]
        assert Counter(tuple(r) for r in drawn.collect()) == plain_draw(rows, texts, percent, words, 7)
    assert resampling.resample(odd_docs, target.limit(0), 50, 1).filter(F.col("rank").isNotNull()).count() == 4


def test_weighted_median_leaves_a_quarter_on_each_side():
    rng = random.Random(2)
    for _ in range(300):
        parts = [[(rng.randrange(50), rng.randrange(9), i) for i in range(rng.randint(1, 40))] for _ in range(rng.randint(1, 9))]
        ordered = [sorted(part, key=lambda k: (-k[0], *k[1:])) for part in parts]
        pivot = resampling.weighted_median([(len(part), part[len(part) // 2]) for part in ordered])
        keys = [(-k[0], *k[1:]) for part in parts for k in part]
        ahead = sum(k < (-pivot[0], *pivot[1:]) for k in keys)
        assert ahead <= 3 * len(keys) / 4 and len(keys) - ahead - 1 <= 3 * len(keys) / 4

"""Near duplicates, repeated passages, line blocks and vectors against plain comparisons of all pairs."""

from __future__ import annotations

from collections import Counter

import numpy as np

from geoframe.llm import line_blocks, ngram_join, repeats, vector_dups
from geoframe.llm.keycounts import levels_of, with_key_levels


def lowest(ids, links):
    """Smallest reachable id of each position, by repeated merging."""
    label = list(range(len(ids)))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    groups = {}
    for i, x in enumerate(label):
        if ids[i] is not None:
            groups[x] = min(groups.get(x, ids[i]), ids[i])
    return [groups.get(x, ids[i]) for i, x in enumerate(label)]


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected_groups(rows):
    sets = [shingles(t) for _, t in rows]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    return sorted(zip([d for d, _ in rows], map(len, sets), lowest([d for d, _ in rows], links), strict=True), key=str)


def test_groups_match_all_pairs(docs, odd_docs, no_docs):
    for table in (docs, odd_docs, no_docs):
        rows = [(r["doc_id"], r["text"]) for r in table.select("doc_id", "text").collect()]
        got = sorted((tuple(r) for r in ngram_join.near_duplicate_components(table).collect()), key=str)
        assert got == expected_groups(rows)


def test_large_group_of_near_copies(spark):
    # made-up copies of one text with a few words changed: every shingle is frequent, and the group spans blocks
    rng = np.random.default_rng(3)
    rows = []
    for i in range(900):
        words = ["t{}".format(k) for k in range(120)]
        for k in rng.integers(0, 120, rng.integers(0, 5)):
            words[k] = "c{}".format(rng.integers(0, 1000))
        rows.append((i, " ".join(words)))
    got = sorted((tuple(r) for r in ngram_join.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == expected_groups(rows)


def test_group_of_several_blocks(spark, monkeypatch):
    # made-up copies of one text with a few words changed, in blocks that hold a part of them
    monkeypatch.setattr(ngram_join, "BLOCK_NODES", 60)
    rng = np.random.default_rng(4)
    rows = []
    for i in range(200):
        words = ["t{}".format(k) for k in range(100)]
        for k in rng.integers(0, 100, rng.integers(0, 6)):
            words[k] = "c{}".format(rng.integers(0, 1000))
        rows.append((i, " ".join(words)))
    got = sorted((tuple(r) for r in ngram_join.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == expected_groups(rows)


def test_chained_texts_are_not_compared(spark, monkeypatch):
    """Texts that share a third of their words with the next one have no partner, however long the chain."""
    rows = [(i, " ".join("w{}".format(k) for k in range(30 * i, 30 * i + 48))) for i in range(300)]
    rows += [(300, rows[0][1] + " end"), (301, rows[9][1] + " end")]
    compared, compare = [], ngram_join._compare
    monkeypatch.setattr(ngram_join, "_compare", lambda sets: compared.append(sets.count()) or compare(sets))
    got = sorted((tuple(r) for r in ngram_join.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == expected_groups(rows)
    assert compared == [4]


def test_labels_over_many_tiles():
    rng = np.random.default_rng(8)
    base = [np.unique(rng.integers(0, 1 << 60, 40).astype(np.uint64)) for _ in range(30)]
    sets = []
    for i in range(1300):  # each differs from one of the bases by up to eight members
        own = base[i % 30].copy()
        own[: i % 9] = rng.integers(0, 1 << 60, i % 9)
        sets.append(np.unique(own))
    common = ngram_join.common_counts(sets)
    size = np.array([len(s) for s in sets])
    linked = 100 * common >= 80 * (size[:, None] + size[None, :] - common)
    assert (ngram_join.linked_labels(sets) == ngram_join.smallest_reachable(linked)).all()


def test_near_copies_among_rows_without_ids(spark):
    # made-up near copies: some texts are only in rows without an id, or share an id with another text
    near = [" ".join("{}{}".format(name, "x" if i == 70 + k else i) for i in range(80)) for name in "abc" for k in range(3)]
    rows = [(None, near[0]), (None, near[1]), (None, near[1]), (7, near[2]), (None, near[3]), (None, near[4]), (5, near[6]), (5, near[2]), (8, near[8]), (9, None), (9, None), (3, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS row", "3 AS _kept", "4 AS component")
    assert sorted((tuple(r) for r in ngram_join.near_duplicate_components(table).collect()), key=str) == expected_groups(rows)
    kept = ngram_join.first_of_each_group(table)
    assert kept.columns == table.columns
    kept = {(r["doc_id"], r["text"]) for r in kept.collect()}
    assert kept - {(None, near[3]), (None, near[4])} == {(5, near[2]), (5, near[6]), (9, None), (3, "")} and len(kept) == 5


def test_key_levels(spark):
    keys = [np.array(k, np.uint64) for k in ([5, 5, 9], [9, 9, 9, 2**63 + 1], [])]
    chunks = spark.createDataFrame([(i, k.tobytes()) for i, k in enumerate(keys)], "chunk long, keys binary")
    got = {r["chunk"]: r["levels"] for r in with_key_levels(chunks).collect()}
    joined = {i: np.frombuffer(b"".join(map(bytes, v)), np.uint8).tolist() for i, v in got.items()}
    assert joined == {0: [1, 2], 1: [2, 0]}
    assert levels_of(keys[0], type("Packed", (), {"as_py": lambda self: [b"\1\2"]})()).tolist() == [1, 1, 2]


def test_passages_match_counted_windows(docs, odd_docs, no_docs):
    for table in (docs, odd_docs, no_docs):
        texts = [(r["doc_id"], (r["text"] or "").encode().split()) for r in table.select("doc_id", "text").collect()]
        counts = Counter(tuple(w[i : i + 35]) for _, w in texts for i in range(len(w) - 34))
        expected = []
        for doc_id, words in texts:
            gone = {k for i in range(len(words) - 34) if counts[tuple(words[i : i + 35])] > 1 for k in range(i, i + 35)}
            expected.append((doc_id, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
        got = [tuple(r) for r in repeats.remove_repeated_passages(table).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_patience_alignment():
    assert line_blocks.aligned_blocks([1, 2, 3, 9, 4, 5], [7, 1, 2, 3, 4, 5]) == [(0, 3), (4, 6)]
    assert line_blocks.aligned_blocks([1, 2], [3]) == []
    assert line_blocks.aligned_blocks([1, 1, 1], [1, 1]) == [(0, 2)]


def test_line_blocks(spark, odd_docs, no_docs):
    block = "\n".join("line {} has five words".format(i) for i in range(6))
    rows = [(1, "first\n" + block), (2, "second\n" + block + "\nown end"), (3, "line 1 has five words\nshort"), (4, "first\n" + block), (5, None)]
    got = {r["doc_id"]: (r["text"], r["_n_removed"]) for r in line_blocks.remove_shared_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("second\nown end", 6), 3: (rows[2][1], 0), 4: ("", 7), 5: (None, 0)}
    assert line_blocks.remove_shared_blocks(no_docs).count() == 0
    left = line_blocks.remove_shared_blocks(odd_docs)
    assert left.columns == [*odd_docs.columns, "_n_lines", "_n_removed"]
    assert left.count() == odd_docs.count()


def kept_texts(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in line_blocks.remove_shared_blocks(rows).orderBy("doc_id").collect()]


def passage(name, words=25):
    return " ".join("{}{}".format(name, i) for i in range(words))


def test_passages_from_two_sources(spark):
    rare, common = passage("r"), passage("c")
    texts = ["one\n" + rare, *("start {}\n{}".format(i, common) for i in range(4)), "own\n" + rare + "\nmiddle\n" + common]
    assert kept_texts(spark, texts)[-1] == "own\nmiddle"


def test_block_whose_lines_occur_first_elsewhere(spark):
    a, b, c = passage("a", 12), passage("b", 1), passage("c", 12)
    texts = [passage("x") + "\n" + a, passage("y") + "\n" + b, passage("z") + "\n" + c, "\n".join(["whole", a, b, c]), "\n".join(["own", a, b, c, "end"])]
    assert kept_texts(spark, texts) == [*texts[:4], "own\nend"]


def test_short_lines_of_many_texts(spark):
    often, seldom = passage("o", 8), passage("s", 8)
    texts = ["{}\n{}\n----".format(passage("t{}_".format(i), 3), often) for i in range(50)]
    texts += [seldom + "\nfour", seldom + "\nfive", often, often]
    assert kept_texts(spark, texts) == [texts[0], *(t.replace(often + "\n", "") for t in texts[1:50]), *texts[50:52], "", ""]


def plain_patience(a, b):
    """Positions of ``a`` that patience diff aligns with ``b``, by its definition."""
    at = 0
    while at < min(len(a), len(b)) and a[at] == b[at]:
        at += 1
    if at:
        return set(range(at)) | {at + i for i in plain_patience(a[at:], b[at:])}
    if a and b and a[-1] == b[-1]:
        return {len(a) - 1} | plain_patience(a[:-1], b[:-1])
    once = [(i, b.index(x)) for i, x in enumerate(a) if a.count(x) == b.count(x) == 1]
    best = []  # longest chain that ends with each pair
    for i, j in once:
        best.append(max((c for c in best if c[-1][1] < j), key=len, default=[]) + [(i, j)])
    found, chain = set(), max(best, key=len, default=[])
    for (i, j), (k, m) in zip([(0, 0), *chain], [*chain, (len(a), len(b))]):
        found |= {i + x for x in plain_patience(a[i:k], b[j:m])} if chain else set()
    return found


def test_every_aligned_block(spark):
    """With the lowest limits, all lines go that patience diff aligns with the first text of a line."""
    rng = np.random.default_rng(6)
    texts = []
    for i in range(60):  # made-up texts of shared lines in rising order, with lines of their own
        shared = sorted(rng.choice(40, 8, replace=False))
        texts.append([x for k in shared for x in ("line {}".format(k), *(["own {} {}".format(i, k)] if rng.random() < 0.5 else []))])
    first = {}
    for i, lines in enumerate(texts):
        for x in lines:
            first.setdefault(x, i)
    expected = []
    for i, lines in enumerate(texts):
        gone = set().union(*(plain_patience(lines, texts[k]) for k in {first[x] for x in lines} - {i}))
        expected.append("\n".join(x for k, x in enumerate(lines) if k not in gone))
    rows = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    got = line_blocks.remove_shared_blocks(rows, min_words=1, min_spread=None).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == expected
    assert sum(r["_n_removed"] for r in got) == 60 * 8 - 40


def test_shortest_runs():
    runs = lambda lines, words: line_blocks.shortest_runs(lines, words, {1, 2, 3, 4})
    assert runs([1, 2, 3], [12, 1, 12]) == runs([9, 1, 2, 3, 8], [30, 12, 1, 12, 30]) != set()
    assert len(runs([1, 2, 3, 4], [20, 5, 15, 5])) == 4
    assert runs([1, 9, 2], [12, 1, 12]) == runs([], []) == set()


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 16))
    near = base[rng.integers(0, 20, 500)] + rng.normal(size=(500, 16)) * 0.08
    vectors = np.concatenate([base, near, base[:5]]).astype(np.float32)
    rows = [(i, [float(x) for x in v], int(i % 2)) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    np.fill_diagonal(linked, False)
    component = vector_dups.smallest_reachable(linked)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: tuple(r)[1:] for r in vector_dups.near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == (0, i, True) for i in got if i >= 1000)
    found = sum(got[i][0] for i in range(len(unit)))
    assert 0.97 * linked.sum() <= found <= linked.sum()
    assert all(got[i][0] <= n for i, n in enumerate(linked.sum(axis=1)))
    assert np.mean([got[i][1] == c for i, c in enumerate(component)]) > 0.97
    assert vector_dups.near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_of_every_length_link(spark):
    rng = np.random.default_rng(7)
    rows, expected = [], {}
    for length, many in ((16, 200), (8, 60), (3, 2)):
        first = len(rows)
        vectors = rng.normal(size=(many, length))
        vectors[many // 2 :] = vectors[: many // 2] * 2  # the same direction again
        rows += [(first + i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
        unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        linked = unit @ unit.T >= 0.98
        np.fill_diagonal(linked, False)
        lowest_of = vector_dups.smallest_reachable(linked)
        expected |= {first + i: (int(linked[i].sum()), first + int(lowest_of[i]), lowest_of[i] == i) for i in range(many)}
    rows += [(900, [1.0, 0.0], 0), (901, [1.0, 0.0, 0.0], 0)]  # no pair: another length
    expected |= {900: (0, 900, True), 901: (0, 901, True)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: tuple(r)[1:] for r in vector_dups.near_duplicate_vectors(table).collect()}
    assert got == expected

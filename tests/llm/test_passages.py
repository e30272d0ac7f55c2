"""Shared passages and benchmark leaks, planted and searched by brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from ledgerlens.llm import decontamination as dc
from ledgerlens.llm import passages


def words(rng: random.Random, n: int) -> list[str]:
    return [f"w{min(int(rng.paretovariate(0.4)), 20000)}" for _ in range(n)]


def test_compact_windows_cover_each_long_passage_once():
    rng = np.random.default_rng(1)
    sizes = [300, 3, 46, 90, 0, 45]
    first = np.concatenate(([0], np.cumsum(sizes)))
    of = np.repeat(np.arange(len(sizes)), sizes)
    hashes = rng.integers(0, 1 << 63, len(of)).astype(np.uint64)
    windows = list(zip(*passages.compact_windows(hashes, of, first)))
    for a, b in zip(first, first[1:]):
        for i in range(a, b - passages.SPAN + 1):
            for j in range(i + passages.SPAN - 1, b):
                covering = [c for c, lo, hi in windows if lo <= i <= c <= j <= hi]
                assert covering == [i + int(np.argmin(hashes[i:j + 1]))]


def shared_rows() -> tuple[list[tuple], dict[int, int]]:
    rng = random.Random(4)
    shared = [words(rng, n) for n in (50, 55, 70, 200)]
    rows, holds = [], {}
    for i in range(40):
        text = words(rng, 150)
        if i < 24:
            holds[i] = i % 4
            at = rng.randint(0, 150)
            passage = list(shared[i % 4])
            if i % 4 == 3:
                passage[20 * (i // 4) + 10] = "changed"
            text[at:at] = passage
        rows.append((i, " ".join(text), i))
    loop = " ".join(words(rng, 60)) + " "
    return rows + [(100, None, 1), (101, "", 1), (102, "short text", 1), (103, loop * 3, 1), (104, "a b " * 3000, 1)], holds


def test_passages_of_fifty_words_are_found_and_nothing_else(spark):
    rows, holds = shared_rows()
    df = spark.createDataFrame(rows + [rows[30]], "doc_id long, text string, row int")
    found = passages.repeated_passages(df).collect()
    for r in found:
        assert holds[r.doc_id] == holds[r.first_doc_id] and r.end - r.begin >= 50
    for k in range(4):
        of_passage = {i for i, p in holds.items() if p == k}
        linked = {r.doc_id for r in found if holds[r.doc_id] == k}
        assert len(of_passage - linked) == 1, k  # all but the one that leads


def test_passages_around_a_common_phrase_are_found(spark):
    rng = random.Random(12)
    plain = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    phrase, rows = plain(40), []
    for i in range(300):
        passage = plain(5) + phrase + plain(5)
        rows += [(2 * i + k, " ".join(plain(60) + passage + plain(60))) for k in range(2 if i < 60 else 1)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    linked = {frozenset((r.doc_id, r.first_doc_id)) for r in found}
    assert linked == {frozenset((2 * i, 2 * i + 1)) for i in range(60)}


def test_changed_passages_around_a_common_phrase_are_found(spark):
    rng = random.Random(13)
    plain = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    phrase, rows = plain(35), []
    for i in range(200):
        passage = plain(15) + phrase + plain(15)
        for k in range(2):
            copy = list(passage)
            if k:
                copy[rng.randrange(65)] = "changed"
            rows.append((2 * i + k, " ".join(plain(60) + copy + plain(60))))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    linked = {frozenset((r.doc_id // 2, r.first_doc_id // 2)) for r in found}
    assert all(len(pair) == 1 for pair in linked)
    assert len(linked) >= 0.9 * 200


def test_short_passages_with_changed_words_get_a_common_key():
    rng = random.Random(5)
    plain = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    for size, changes in ((50, 1), (60, 2)):
        texts = []
        for _ in range(600):
            passage = plain(size)
            copy = list(passage)
            for at in rng.sample(range(size), changes):
                copy[at] = f"changed{rng.randrange(10 ** 6)}"
            texts += [" ".join(plain(60) + p + plain(60)) for p in (passage, copy)]
        keys, of, _ = passages._keys(pa.array(texts))
        by_text = [set(keys[of == i].tolist()) for i in range(len(texts))]
        assert sum(bool(a & b) for a, b in zip(by_text[::2], by_text[1::2])) >= 0.95 * 600, size


def test_cut_texts_keep_each_passage_once(spark):
    rows, holds = shared_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string, row int")
    left = {r.doc_id: r for r in passages.cut_repeats(df).collect()}
    assert set(left) == {r[0] for r in rows}
    for i, text, _ in rows:
        if i not in holds:
            assert left[i].text == text
    for k, n in enumerate((50, 55, 70, 200)):
        lost = sorted(len(r[1].split()) - len(left[r[0]].text.split()) for r in rows if holds.get(r[0]) == k)
        assert lost[0] == 0 and all(abs(x - n) <= 12 for x in lost[1:]), (k, lost)
    assert passages.cut_repeats(df.limit(0)).count() == 0


def test_edit_distance():
    a = np.array([1, 2, 3, 4, 5])
    for text, expected in (([1, 2, 3, 4, 5, 9, 9], (0, 5)), ([1, 2, 4, 5, 9], (1, 4)), ([1, 7, 3, 4, 5], (1, 5)), ([], (5, 0))):
        assert dc.edit_distance(a, np.array(text, int)) == expected


def test_leaks_reach_target_recall_and_clean_documents_stay(spark):
    rng = random.Random(9)
    items = [(k, " ".join(words(rng, rng.randint(10, 90)))) for k in range(60)] + [(900, None), (901, "too short"), (902, "")]
    rows, planted = [], {}
    for i in range(600):
        text = words(rng, 120)
        if i < 400:
            item = items[i % 60][1].split()
            for _ in range(int(len(item) * 0.1) if i >= 200 else 0):
                kind, at = rng.randrange(3), rng.randrange(len(item))
                item[at:at + (kind != 0)] = ["new"] if kind < 2 else []
            at = rng.randint(0, 120)
            text[at:at] = item
            planted[i] = i % 60
        rows.append((i, " ".join(text), 1))
    rows += [(1000, None, 1), (1001, "", 1), (1002, "x " * 50000, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in dc.find_leaks(df, benchmark).collect()}
    assert {d for d, _ in found} <= set(planted)
    exact = [(i, k) for i, k in planted.items() if i < 200]
    edited = [(i, k) for i, k in planted.items() if i >= 200]
    assert all(p in found for p in exact)
    assert sum(p in found for p in edited) >= 0.9 * len(edited)
    clean = dc.drop_leaks(df, benchmark)
    assert clean.columns == df.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - {d for d, _ in found}
    assert dc.find_leaks(df.limit(0), benchmark).count() == dc.find_leaks(df.limit(5), benchmark.limit(0)).count() == 0


def test_items_of_every_length_are_found_at_the_edit_limit():
    rng = random.Random(3)
    plain = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    for size in (8, 10, 15, 31, 45, 63, 90, 150):
        items, texts = [plain(size) for _ in range(200)], []
        for item in items:
            copy = list(item)
            for _ in range(int(size * dc.EDITS)):
                kind, at = rng.randrange(3), rng.randrange(len(copy))
                copy[at:at + (kind != 0)] = [f"new{rng.randrange(10 ** 6)}"] if kind < 2 else []
            texts.append(" ".join(plain(40) + copy + plain(40)))
        found = dc.Index([(i, " ".join(item)) for i, item in enumerate(items)]).find(pa.array(texts))
        assert all(m[0] == m[1] for m in found)
        assert len(found) >= 0.95 * len(items), size


def test_slices_of_other_arrays_are_read_in_place():
    from ledgerlens.llm.words import hash_words
    texts = pa.array(["skip", "a b", None, "b"])
    assert hash_words(texts[1:]).first.tolist() == [0, 2, 2, 3]


def test_short_items_match_only_whole():
    index = dc.Index([(1, "what is two plus two"), (2, "what is two plus two"), (3, ""), (4, "four")])
    texts = ["so what  is two\nplus two ?", None, "", "what is two plus", "plus two", "four what is two plus too", "fourteen"]
    found = {(row, index.ids[item], begin, end, edits) for row, item, begin, end, edits in index.find(pa.array(texts))}
    assert found == {(0, 1, 3, 24, 0), (0, 2, 3, 24, 0), (5, 4, 0, 4, 0)}

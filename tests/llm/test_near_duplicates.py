"""Near-duplicate classes against brute force."""

from __future__ import annotations

import random

from ledgerlens.llm import near_duplicates as nd


def shingles(text: str | None) -> set[tuple[str, ...]]:
    w = (text or "").split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def planted() -> list[tuple]:
    rng = random.Random(2)
    text = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    rows = []
    for _ in range(12):
        base = text(rng.choice([30, 120, 600]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(len(copy) // 100):
                copy[rng.randrange(len(copy))] = "edited"
            rows.append(" ".join(copy))
    rows += [None, "", " ", "two words", "two  words", "other", rows[0], rows[0], " ".join(text(20000))]
    return [(i + 10, t, 1) for i, t in enumerate(rows)] + [(10, rows[0], 1), (None, rows[0], 1), (None, "alone", None)]


def brute_classes(rows: list[tuple]) -> dict[str | None, int | None]:
    texts = sorted({r[1] or "" for r in rows})
    sets = {t: shingles(t) for t in texts}
    group = {t: t for t in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = group[b], group[a]
                group = {t: new if g == old else g for t, g in group.items()}
    return {t: min((r[0] for r in rows if r[0] is not None and group[r[1] or ""] == g), default=None) for t, g in group.items()}


def test_classes_and_survivors_match_brute_force(spark):
    rows = planted()
    df = spark.createDataFrame(rows, "doc_id long, text string, v int")
    expected = brute_classes(rows)
    got = [(r.doc_id, r.class_id) for r in nd.near_duplicate_classes(df).collect()]
    assert sorted(map(str, got)) == sorted(str((i, expected[t or ""])) for i, t, _ in rows)
    left = nd.drop_near_duplicates(df)
    assert left.columns == df.columns
    ids = [r.doc_id for r in left.collect()]
    assert sorted(map(str, ids)) == sorted(map(str, set(expected.values())))


def test_texts_with_a_recurring_line_meet_their_copies(spark):
    rng, rows = random.Random(8), []
    for i in range(40):
        text = [f"w{rng.randrange(10 ** 6)}" for _ in range(100)]
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(text[:50] + text[40:50] * 40 + text[50:]))]
    classes = nd.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in classes} == {i: i - i % 2 for i in range(80)}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_classes(df).count() == 0
    assert nd.drop_near_duplicates(df).count() == 0

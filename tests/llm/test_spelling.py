"""Forms and roots against a comparison of every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerlens.llm import spelling


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(texts: list[str | None], shortest: int, least: int, ratio: int) -> dict[str, tuple]:
    runs = Counter("".join(c.lower() if c.isascii() else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in runs.items() if len(w) >= shortest and k >= least}
    near = {w: [v for v in n if is_near(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def edited(word: str, r: random.Random) -> str:
    i = r.randrange(len(word) + 1)
    return r.choice([word[:i] + word[i + 1:], word[:i] + r.choice("abéÉ") + word[i:], word[:i] + r.choice("abé") + word[i + 1:]])


def test_forms_equal_those_of_all_pairs(spark):
    r = random.Random(8)
    stems = ["".join(r.choice("abéz") for _ in range(r.randrange(5, 13))) for _ in range(150)]
    texts = [" ".join(r.choice([s.upper(), s + "-", s]) for s in r.choices(stems, k=150)) for _ in range(60)]
    variants = [edited(r.choice(stems), r) for _ in range(400)]
    texts += [" ".join(r.choice(variants) + "\n" for _ in range(900)), " ".join(edited(v, r) for v in variants * 2)]
    texts += ["anotherword " * 3000, "anotherwrd " * 150, "anothrwrd " * 9, "×" * 9 + " " + "÷" * 9, "a" * 5000, "a" * 5001, "", None] * 2
    df = spark.createDataFrame([(1, t, "x") for t in texts], "doc_id long, text string, word string").repartition(5)
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_forms(df).collect()}
    assert got == plain(texts, 7, 2, 10)
    assert got["anothrwrd"][:2] == ("anotherwrd", "anotherword")
    assert spelling.spelling_forms(df.limit(0)).count() == 0


def test_blocks_of_many_words_find_every_pair():
    r = random.Random(9)
    words = sorted({"".join(r.choice("ab") for _ in range(r.choice([11, 12]))) for _ in range(9000)})
    a, b = spelling.near_pairs(words, 11)
    got = sorted((words[i], words[j]) for i, j in zip(a, b))
    known = set(words)
    expected = {(w, w[:i] + c + w[i + k:]) for w in words if len(w) == 11 for i in range(12) for c in "ab" for k in (0, 1)}
    assert got == sorted((w, v) for w, v in expected if v in known and is_near(w, v))


def test_texts_are_cut_between_words():
    text = "ab cdéfgh, ijk " * 50
    for size in (1, 2, 5, 64):
        parts = list(spelling.text_parts(text, size))
        assert "".join(parts) == text
        assert [w for p in parts for w in spelling.RUN.findall(p)] == spelling.RUN.findall(text)

"""The rules' estimated behaviour against votes drawn with known accuracies."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerlens.llm.quality import estimate

NAMES = list("abcdef")


@pytest.mark.parametrize("good_share", [0.9, 0.6])
@pytest.mark.parametrize("accuracies", [(0.9, 0.8, 0.7, 0.75, 0.85, 0.65), (0.95, 0.6, 0.6, 0.6, 0.9, 0.7)])
def test_verdicts_come_close_to_the_best_possible(good_share, accuracies):
    rng = random.Random(1)
    seen = {True: Counter(), False: Counter()}
    for _ in range(50_000):
        good = rng.random() < good_share
        seen[good][tuple(0 if rng.random() < 0.2 else 1 if (rng.random() < a) == good else -1 for a in accuracies)] += 1
    patterns = seen[True] + seen[False]
    model = estimate(patterns, NAMES)
    says_good = {p: model.odds + sum(model.terms[n][v] for n, v in zip(NAMES, p)) >= 0 for p in patterns}
    right = sum(seen[says_good[p]][p] for p in patterns)
    best = sum(max(seen[True][p], seen[False][p]) for p in patterns)
    assert right >= 0.99 * best


def test_a_few_documents_are_judged_by_what_is_assumed():
    model = estimate({(1,) * 6: 3, (-1, -1, 1, 1, 1, 1): 1}, NAMES)
    odds = lambda p: model.odds + sum(model.terms[n][v] for n, v in zip(NAMES, p))
    assert odds((1,) * 6) > 0 > odds((-1, -1, 1, 1, 1, 1))
    assert estimate({}, NAMES).odds > 0

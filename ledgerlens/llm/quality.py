"""Document quality by weak supervision.

Each rule looks at a few counts of a text and votes "poor" (-1) or "good" (1), or
abstains (0).  Expectation-maximisation over the counts of vote patterns estimates the
share of good documents and how each rule votes on good and on poor ones; no labels are
needed.  A document is kept if the posterior probability that it is good reaches one half.  There are at most
3 ** len(RULES) patterns, so the model is fitted on the driver for any number of rows.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  Null and empty texts have no words and fail the base rules.
Equal rows get equal verdicts.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.runtime import written

SEPARATORS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
WINDOW = 8  # words in a window that may repeat
# How a rule is assumed to vote on good and on poor documents before any were seen, and
# as how many documents of that kind this counts.
ASSUMED = {"good": {1: 0.9, 0: 0.099, -1: 0.001}, "poor": {1: 0.6, 0: 0.1, -1: 0.3}}
ASSUMED_DOCUMENTS = {"good": 1000, "poor": 1}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_exclaims",
            "n_lines", "n_open_lines")


def measure(docs: DataFrame, text_col: str = "text", name: str = "measures") -> DataFrame:
    """Add a struct column with the counts in ``MEASURES``; all other columns stay."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    df = docs.withColumn("_words", F.array_remove(F.split(text, SEPARATORS), "")).withColumn(
        "_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)))
    df = df.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    one_window = lambda i: F.xxhash64(*[F.get(F.col("_hashes"), i + k) for k in range(WINDOW)])
    df = df.withColumn("_windows", F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW), one_window)).otherwise(F.array().cast("array<bigint>")))
    # Texts in which a window recurs: sort windows with their places, keep the places of
    # those equal to a neighbour, and add up the words that they cover.
    recurs = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = df.withColumn("_sorted", F.when(recurs, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, i, other: F.coalesce(x["h"] == F.get(F.col("_sorted"), other)["h"], F.lit(False))
    df = df.withColumn("_places", F.sort_array(F.transform(F.filter(
        "_sorted", lambda x, i: same(x, i, i - 1) | same(x, i, i + 1)), lambda x: x["i"])))
    covered = F.aggregate(F.transform("_places", lambda p, i: F.least(
        F.lit(WINDOW), F.get(F.col("_places"), i + 1) - p)), F.lit(0).cast("bigint"), lambda a, n: a + n)
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_exclaims": F.regexp_count(text, F.lit("!")),
        "n_lines": F.size("_lines"),
        "n_open_lines": F.size(F.filter("_lines", lambda line: ~line.rlike(r"[.!?:;)\x22'»”][\x20\x09-\x0D]*$"))),
    }
    return df.withColumn(name, F.struct(*[counts[m].cast("long").alias(m) for m in MEASURES])).drop(
        "_words", "_lines", "_hashes", "_windows", "_sorted", "_places")


def _votes(share: Column, good: float, poor: float) -> Column:
    return F.when(share <= good, 1).when(share > poor, -1).otherwise(0)


def rules(m: Column) -> dict[str, Column]:
    """The vote of each rule, from a measures column."""
    words, chars, lines = (F.greatest(m[k], F.lit(1)) for k in ("n_words", "word_chars", "n_lines"))
    mean = m["word_chars"] / words
    return {
        "symbols": _votes(m["n_symbols"] / words, 0.02, 0.1),
        "capitals": _votes(m["n_upper"] / chars, 0.1, 0.3),
        "exclamations": _votes(m["n_exclaims"] / words, 0.02, 0.1),
        "word_length": F.when(mean.between(3.5, 8), 1).when(mean.between(3, 10), 0).otherwise(-1),
        "repeated_lines": _votes(m["n_dup_lines"] / lines, 0.1, 0.6),
        "open_lines": _votes(m["n_open_lines"] / lines, 0.2, 0.6),
    }


def base_failed(m: Column) -> Column:
    """Too short, or over 30 % of the words in windows that recur."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


class RuleModel(NamedTuple):
    """Log-odds that a document is good: those of any document, and a term for each rule's vote."""

    odds: float
    terms: dict[str, dict[int, float]]

    def posterior(self, m: Column) -> Column:
        """Probability that a document is good."""
        odds = F.lit(self.odds)
        for name, vote in rules(m).items():
            term = self.terms[name]
            odds = odds + F.when(vote == 1, term[1]).when(vote == -1, term[-1]).otherwise(term[0])
        return 1 / (1 + F.exp(-odds))


def estimate(patterns: dict[tuple[int, ...], int], names: list[str]) -> RuleModel:
    """Expectation-maximisation over how often each combination of votes occurs.

    It estimates the share of good documents and how each rule votes on good and on poor
    ones.  It starts from "poor if any rule says so" and ends when no posterior moves.
    What is assumed fades as more documents are seen.  It still decides where votes alone
    can't, as when only one rule ever objects: good documents are rarely called poor.
    """
    good, moved = {p: 0.1 if -1 in p else 0.95 for p in patterns}, 1.0
    while True:
        total = {kind: float(n) for kind, n in ASSUMED_DOCUMENTS.items()}
        votes = {kind: {n: {v: ASSUMED_DOCUMENTS[kind] * rate for v, rate in ASSUMED[kind].items()} for n in names} for kind in ASSUMED}
        for p, count in patterns.items():
            for kind, share in (("good", good[p]), ("poor", 1 - good[p])):
                total[kind] += count * share
                for n, v in zip(names, p):
                    votes[kind][n][v] += count * share
        odds = math.log(total["good"] / total["poor"])
        terms = {n: {v: math.log(votes["good"][n][v] / votes["poor"][n][v]) - odds for v in (-1, 0, 1)} for n in names}
        if moved < 1e-5:
            return RuleModel(odds, terms)
        new = {p: 1 / (1 + math.exp(-odds - sum(terms[n][v] for n, v in zip(names, p)))) for p in patterns}
        moved = max((abs(new[p] - good[p]) for p in patterns), default=0.0)
        good = new


def fit_rules(measured: DataFrame, name: str = "measures") -> RuleModel:
    """Estimate the rules' behaviour over all rows that pass the base rules.

    ``measured`` should be a written table: the counts are costly to make.
    """
    votes = rules(F.col(name))
    rows = measured.where(~base_failed(F.col(name))).select(*[v.alias(f"v_{n}") for n, v in votes.items()])
    counts = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n")).collect()
    return estimate({tuple(r[:-1]): r["n"] for r in counts}, list(votes))


def kept(m: Column, model: RuleModel) -> Column:
    return ~base_failed(m) & (model.posterior(m) >= 0.5)


def filter_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text is good, with their columns as they were."""
    measured = written(measure(docs, text_col, "_measures"), "measured")
    return measured.where(kept(F.col("_measures"), fit_rules(measured, "_measures"))).drop("_measures")

"""Distributed ranks and tiles, profiling counts and approximate variants."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerlens.operators.ranking import global_rank, ntile, top_n


def test_global_rank_matches_row_number(spark):
    # Many ties and NULLs in the first key; the id makes the order total.
    df = spark.range(0, 5000).select(
        F.col("id"), F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") % 13).alias("v"))
    df = df.repartition(11)
    order = [F.col("v").asc_nulls_first(), F.col("id")]
    got = global_rank(df, order, "r").select("id", "r")
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("w"))
    assert got.join(want, "id").where(F.col("r") != F.col("w")).count() == 0
    assert got.count() == 5000


def test_ntile_matches_builtin(spark):
    for n in (1, 2, 3, 4, 5, 7, 101):
        df = spark.range(0, n).select(F.col("id"), (F.col("id") % 3).alias("v")).repartition(3)
        order = [F.col("v"), F.col("id")]
        got = ntile(df, order, 4, "q").select("id", "q")
        want = df.select("id", F.ntile(4).over(Window.orderBy(*order)).alias("w"))
        assert got.join(want, "id").where(F.col("q") != F.col("w")).count() == 0


def test_top_n_ranks(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(50)], "id long, v long")
    out = top_n(df, [F.col("v").desc(), F.col("id")], 3).collect()
    assert [(r.id, r.rank) for r in out] == [(4, 1), (9, 2), (14, 3)]


def test_group_quantiles_match_percentile(spark):
    from ledgerlens.operators.ranking import group_quantiles
    # one hot group holding most rows, repeated values, NULLs
    rows = [(0 if i % 10 else 1 + i % 3, float(i % 17) if i % 11 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, v double").repartition(7)
    got = {r.g: (r.a, r.b, r.c) for r in group_quantiles(df, ["g"], "v", [0.25, 0.5, 0.9],
                                                         ["a", "b", "c"]).collect()}
    want = {r.g: tuple(r.p) for r in df.groupBy("g").agg(
        F.percentile("v", [0.25, 0.5, 0.9]).alias("p")).collect()}
    assert got.keys() == want.keys()
    for g in got:
        assert all(abs(x - y) < 1e-9 for x, y in zip(got[g], want[g]))


def test_rank_is_exact_on_many_rows_with_other_columns_and_without_exchange_reuse(spark):
    from ledgerlens.operators.ranking import global_rank, group_quantiles
    rows = spark.range(400_000).select("id", F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("other"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            ranked = global_rank(rows, [F.col("k")])
            facts = ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
            assert tuple(facts) == (400_000, 1, 400_000)
            later = ranked.select("k", "rank").sample(0.001, 1).orderBy("k").collect()
            assert [r.rank for r in later] == sorted(r.rank for r in later)
            halves = group_quantiles(rows.select((F.col("id") % 2).alias("g"), "id"), ["g"], "id", [0.5], ["m"]).collect()
            assert {r.g: r.m for r in halves} == {0: 199_999.0, 1: 200_000.0}
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")


def test_only_large_groups_are_ranked_over_all_rows(spark, monkeypatch):
    from ledgerlens.operators import ranking
    rows = [(i % 5 if i % 2 else 7, f"m{i % 3}", float(i * i % 101) if i % 11 else None) for i in range(900)] + [(None, "m0", 1.0)]
    df = spark.createDataFrame(rows, "g long, m string, v double").repartition(5)
    ranked: list[int] = []
    rank = ranking.global_rank

    def counted(df, *args, **kwargs):
        ranked.append(df.count())
        return rank(df, *args, **kwargs)

    monkeypatch.setattr(ranking, "global_rank", counted)

    def found() -> list:
        return sorted(ranking.group_quantiles(df, ["g", "m"], "v", [0.5, 0.9], ["a", "b"]).collect())

    small = found()
    assert ranked == [] and len(small) == 18
    monkeypatch.setattr(ranking, "LARGE_GROUP", 100)
    assert found() == small
    assert ranked == [sum(g == 7 and v is not None for g, _, v in rows)]

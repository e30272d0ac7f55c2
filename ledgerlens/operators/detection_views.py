"""Tables over scored customers and transactions.

Customer inputs carry the three detector labels (-1 unusual, 1 normal) and
the forest score; transaction inputs carry ``fraud_score`` and
``fraud_prediction``.  Global statistics (minimum, maximum, totals) are
one-row aggregates broadcast back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import group_quantiles, top_n

DETECTOR_LABELS = ["anomaly_iso_forest", "anomaly_svm", "anomaly_elliptic"]
MIN_VOTES = 2
HIGH_RISK_THRESHOLD = 70.0
BOX_FEATURES = ["payment_delay_days_mean", "amount_sum", "payment_id_count", "recency_days"]


def anomaly_consensus(df: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Number of detectors voting -1, and whether at least ``min_votes`` agree."""
    votes = sum((F.when(F.col(c) == -1, 1).otherwise(0) for c in DETECTOR_LABELS[1:]),
                F.when(F.col(DETECTOR_LABELS[0]) == -1, 1).otherwise(0))
    return df.withColumn("anomaly_consensus", votes.cast("int")).withColumn(
        "is_anomaly", F.col("anomaly_consensus") >= min_votes)


def top_anomalous_customers(scored: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("score").asc_nulls_last(), F.col("customer_id")]
    return top_n(scored, order, n).select(
        "rank", "customer_id", "score", "is_anomaly", "amount_sum",
        "payment_delay_days_mean").orderBy("rank")


def high_risk_customers(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("is_anomaly")).select(
        "customer_id", "score", "amount_sum", "payment_delay_days_mean", "payment_id_count",
        "recency_days", "anomaly_consensus").orderBy("score", "customer_id")


def anomaly_cohort_profile(scored: DataFrame) -> DataFrame:
    return scored.groupBy("is_anomaly").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("payment_delay_days_mean").alias("avg_delay"),
        F.avg("amount_sum").alias("avg_amount_sum"),
        F.avg("payment_id_count").alias("avg_payment_count"),
        F.avg("recency_days").alias("avg_recency")).orderBy("is_anomaly")


def consensus_distribution(scored: DataFrame, detectors: int = 3) -> DataFrame:
    """Customers per vote count 0..detectors, zero counts included."""
    counts = scored.groupBy("anomaly_consensus").agg(F.count(F.lit(1)).alias("customers"))
    levels = scored.sparkSession.range(0, detectors + 1).select(
        F.col("id").cast("int").alias("anomaly_consensus"))
    return levels.join(F.broadcast(counts), "anomaly_consensus", "left").select(
        "anomaly_consensus", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias(
            "customers")).orderBy("anomaly_consensus")


def score_histogram(df: DataFrame, col: str, bins: int = 30,
                    marker: Column | None = None) -> DataFrame:
    """Equal-width histogram of one score; the maximum lands in the last bin.

    ``marker`` is an aggregate expression (for example the highest score among
    anomalies) repeated on every row; without it the marker is NULL.
    """
    x = F.col(col).cast("double")
    stats = df.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"),
                   (marker if marker is not None else F.lit(None).cast("double")).alias("marker"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = df.where(x.isNotNull()).crossJoin(F.broadcast(stats)).select(
        F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
            F.least(F.floor((x - F.col("_lo")) / width) + 1, F.lit(bins))).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.crossJoin(F.broadcast(stats)).join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(
            F.col("_lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.col("marker").cast("double").alias("marker")).orderBy("bin")


def _long_features(scored: DataFrame, features: list[str]) -> DataFrame:
    return scored.select("is_anomaly", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f in features])).alias("p")).select("is_anomaly", "p.feature", "p.value").where(
        F.col("value").isNotNull())


def cohort_box_stats(scored: DataFrame, features: list[str] | None = None,
                     approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier counts per (cohort, feature).

    Exact quartiles interpolate between order statistics at (n - 1) p, found
    by a distributed rank (no cohort is buffered in one task); with
    ``approximate`` they come from mergeable ``percentile_approx`` sketches
    (rank error about 1 / ``accuracy``).  Whiskers and outliers are then exact
    with a second pass that joins the few quartile rows back.
    """
    long = _long_features(scored, features or BOX_FEATURES)
    keys = ["is_anomaly", "feature"]
    if approximate:
        q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
        quart = long.groupBy(*keys).agg(q.alias("_q")).select(
            *keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"))
    else:
        quart = group_quantiles(long, keys, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    # At most (cohorts x features) quartile rows: a bounded broadcast.
    joined = long.join(F.broadcast(quart), keys)
    fences = joined.groupBy(*keys).agg(
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < lo_fence) | (F.col("value") > hi_fence)).alias("outliers"))
    return quart.join(fences, keys).select(
        *keys, "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("bigint").alias("outliers")).orderBy(*keys)


def transaction_risk_features(merged: DataFrame, keep_all: bool = False) -> DataFrame:
    """Delay, global |z| of amount and delay, weekend and unusual-delay flags per merged row.

    With ``keep_all`` the other merged columns follow the nine risk columns.
    """
    rows = merged.withColumn("payment_delay_days",
                             F.datediff("payment_date", "order_date").cast("int"))
    stats = rows.agg(F.avg(F.col("amount").cast("double")).alias("_am"),
                     F.stddev_samp(F.col("amount").cast("double")).alias("_as"),
                     F.avg("payment_delay_days").alias("_dm"),
                     F.stddev_samp(F.col("payment_delay_days").cast("double")).alias("_ds"))
    joined = rows.crossJoin(F.broadcast(stats))

    def z(c: Column, mean: str, std: str) -> Column:
        return F.when(F.col(std) > 0, F.abs(c.cast("double") - F.col(mean)) / F.col(std))

    return joined.select(
        "payment_id", "customer_id", "amount", "payment_date", "payment_delay_days",
        z(F.col("amount"), "_am", "_as").alias("amount_zscore"),
        z(F.col("payment_delay_days"), "_dm", "_ds").alias("delay_zscore"),
        F.when(F.weekday("payment_date") >= 5, 1).otherwise(0).cast("int").alias("is_weekend"),
        F.when(F.abs(F.col("payment_delay_days")) > 365, 1).otherwise(0).cast("int").alias(
            "unusual_delay"),
        *([c for c in merged.columns if c not in ("payment_id", "customer_id", "amount",
                                                   "payment_date")] if keep_all else []))


def fraud_risk_score(scored: DataFrame) -> DataFrame:
    """100 x (1 - (s - min) / (max - min)) over all rows; NULL when max = min."""
    stats = scored.agg(F.min("fraud_score").alias("_fmin"), F.max("fraud_score").alias("_fmax"))
    rng = F.col("_fmax") - F.col("_fmin")
    return scored.crossJoin(F.broadcast(stats)).withColumn(
        "fraud_risk_score",
        F.when(rng > 0, 100 * (1 - (F.col("fraud_score") - F.col("_fmin")) / rng))).drop(
        "_fmin", "_fmax")


def top_suspicious_transactions(scored: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("fraud_risk_score").desc_nulls_last(), F.col("payment_id").asc_nulls_first(),
             F.col("customer_id").asc_nulls_first(), F.col("amount").asc_nulls_first(),
             F.col("payment_date").asc_nulls_first()]
    return top_n(scored, order, n).select(
        "rank", "payment_id", "customer_id", "amount", "payment_date",
        "fraud_risk_score").orderBy("rank")


def high_risk_transactions(scored: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    return scored.where(F.col("fraud_risk_score") > threshold).select(
        "payment_id", "customer_id", "amount", "payment_date", "method", "fraud_prediction",
        "fraud_risk_score")


def fraud_cohort_profile(scored: DataFrame) -> DataFrame:
    return scored.groupBy("fraud_prediction").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"),
        F.avg("payment_delay_days").alias("avg_delay"),
        F.count_if(F.col("is_weekend") == 1).alias("weekend_count"),
    ).withColumn("weekend_pct", F.col("weekend_count") * 100.0 / F.col("transactions")).select(
        F.col("fraud_prediction").cast("int").alias("fraud_prediction"), "transactions",
        "avg_amount", "avg_delay", "weekend_count", "weekend_pct").orderBy("fraud_prediction")


def fraud_by_method(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("method").isNotNull()).groupBy("method").agg(
        F.count_if(F.col("fraud_prediction") == -1).alias("flagged"),
        F.count_if(F.col("fraud_prediction") == 1).alias("normal")).orderBy("method")


def detection_summary(customers: DataFrame, transactions: DataFrame,
                      threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """One row of customer and transaction detection totals; a zero divisor gives NULL."""
    c = customers.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("anomaly_iso_forest") == -1).alias("iso_flagged"),
        F.count_if(F.col("anomaly_svm") == -1).alias("svm_flagged"),
        F.count_if(F.col("anomaly_elliptic") == -1).alias("elliptic_flagged"),
        F.count_if(F.col("is_anomaly")).alias("consensus_flagged"))
    t = transactions.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("fraud_prediction") == -1).alias("fraud_flagged"),
        F.count_if(F.col("fraud_risk_score") > threshold).alias("high_risk"))

    def pct(num: str, den: str) -> Column:
        return F.when(F.col(den) > 0, F.col(num) * 100.0 / F.col(den))

    return c.crossJoin(t).select(
        "customers", "iso_flagged", pct("iso_flagged", "customers").alias("iso_pct"),
        "svm_flagged", pct("svm_flagged", "customers").alias("svm_pct"),
        "elliptic_flagged", pct("elliptic_flagged", "customers").alias("elliptic_pct"),
        "consensus_flagged", pct("consensus_flagged", "customers").alias("consensus_pct"),
        "transactions", "fraud_flagged", pct("fraud_flagged", "transactions").alias("fraud_pct"),
        "high_risk")


def combined_customer_risk(segmented: DataFrame, anomalies: DataFrame,
                           transactions: DataFrame) -> DataFrame:
    """Each segmented customer with anomaly flag, forest score and mean transaction risk."""
    risk = transactions.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.avg("fraud_risk_score").alias("avg_risk"))
    an = anomalies.select("customer_id", F.col("is_anomaly").alias("_is_anomaly"),
                          F.col("score").alias("_score"))
    joined = segmented.select("customer_id", "segment", "amount_sum").join(
        an, "customer_id", "left").join(risk, "customer_id", "left")
    return joined.select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "amount_sum",
        F.coalesce(F.col("_is_anomaly"), F.lit(False)).alias("is_anomaly"),
        F.col("_score").alias("score"),
        F.coalesce(F.col("avg_risk"), F.lit(0.0)).alias("avg_risk")).orderBy(
        F.col("score").asc_nulls_last(), "customer_id")


def combined_overview(combined: DataFrame) -> DataFrame:
    return combined.agg(F.count(F.lit(1)).alias("customers"),
                        F.count_if(F.col("is_anomaly")).alias("anomalies"),
                        F.sum("amount_sum").cast("double").alias("revenue"),
                        F.avg("avg_risk").alias("avg_customer_risk"))


def anomaly_rate_by_segment(df: DataFrame) -> DataFrame:
    return df.groupBy(F.col("segment").cast("int").alias("segment")).agg(
        F.count_if(~F.col("is_anomaly")).alias("normal"),
        F.count_if(F.col("is_anomaly")).alias("anomalous"),
    ).withColumn("anomaly_pct", F.col("anomalous") * 100.0 / (F.col("normal") + F.col("anomalous"))
                 ).orderBy("segment")


def behavior_vs_cluster_crosstab(behavior: DataFrame, clusters: DataFrame) -> DataFrame:
    """Customers per (behaviour segment, cluster), for customers on both sides."""
    b = behavior.select("customer_id", F.col("segment").alias("behavior_segment"))
    c = clusters.select("customer_id", F.col("segment").cast("int").alias("cluster"))
    return b.join(c, "customer_id").groupBy("behavior_segment", "cluster").agg(
        F.count(F.lit(1)).alias("customers")).orderBy("behavior_segment", "cluster")


def anomaly_rate_by_behavior(behavior: DataFrame, anomalies: DataFrame) -> DataFrame:
    b = behavior.select("customer_id", F.col("segment").alias("behavior_segment"))
    a = anomalies.select("customer_id", "is_anomaly")
    return b.join(a, "customer_id").groupBy("behavior_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("is_anomaly")).alias("anomalous"),
    ).withColumn("anomaly_pct", F.col("anomalous") * 100.0 / F.col("customers")).orderBy(
        "behavior_segment")


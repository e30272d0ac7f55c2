"""Segmentation, classifier and detection runs over the customer features."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import classifier as clf
from ledgerlens.operators import clustering
from ledgerlens.operators import detection_views as dv
from ledgerlens.operators import features as feat
from ledgerlens.operators.isolation_forest import isolation_forest
from ledgerlens.operators.outliers import elliptic_envelope, one_class_svm
from ledgerlens.operators.segments import label_segments
from ledgerlens.plans.preparation import customer_features_of, merged_payments
from ledgerlens.runtime import read_table, table_path, written
from ledgerlens.sources.sinks import export_csv, latest_run, new_run, read_latest, refresh_table

K = 4
SEED = 42
MODEL_DIR = "segment_model"


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features, written once for jobs that read them many times."""
    return written(customer_features_of(spark, data_dir), "customer-features")


def _scaled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    features = _features(spark, data_dir)
    scaled, _ = feat.standardize(features, feat.FEATURES)
    return features, scaled


def segment_customers(features: DataFrame, restarts: int = 10) -> tuple[DataFrame, list[list[float]], float]:
    """Scaled features with ``segment``, the settled centres and their inertia."""
    scaled, _ = feat.standardize(features, feat.FEATURES)
    return clustering.kmeans_segments(scaled, feat.FEATURES, K, SEED, restarts)


def customer_segmentation_run(spark: SparkSession, data_dir: str, root: str | None = None,
                              restarts: int = 10) -> DataFrame:
    """k-means (k = 4) on standardized features plus a 2-D projection; writes segments and centres."""
    features = _features(spark, data_dir)
    segmented, centers, inertia = segment_customers(features, restarts)
    projected, ratios = clustering.pca_projection(segmented, feat.FEATURES)
    labels = projected.select("customer_id", "segment", "pca_1", "pca_2")
    write_labels(spark, data_dir, segmented, root)
    full = features.join(labels, "customer_id")
    path = table_path(spark, "customer_segments", root)
    refresh_table(full, path)
    refresh_table(spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centers)],
        "segment int, center array<double>").withColumn("inertia", F.lit(inertia)),
        table_path(spark, "segment_centres", root))
    refresh_table(spark.createDataFrame([(i + 1, r) for i, r in enumerate(ratios)],
                                        "component int, explained_variance_ratio double"),
                  table_path(spark, "segment_pca_variance", root))
    return read_latest(spark, path).select(
        "customer_id", F.col("segment").cast("int"), "pca_1", "pca_2")


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and squared-Euclidean silhouette for k = 2..10, each the best of ten starts."""
    _, scaled = _scaled(spark, data_dir)
    return clustering.kmeans_sweep(scaled, feat.FEATURES)


def pca_projection(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Two principal components of the standardized features; writes the explained ratios."""
    _, scaled = _scaled(spark, data_dir)
    projected, ratios = clustering.pca_projection(scaled, feat.FEATURES)
    refresh_table(spark.createDataFrame([(i + 1, r) for i, r in enumerate(ratios)],
                                        "component int, explained_variance_ratio double"),
                  table_path(spark, "pca_explained_variance", root))
    return projected.select("customer_id", "pca_1", "pca_2")


def _tag(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def labels_path(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    return table_path(spark, f"segment_labels/{_tag(data_dir)}", root)


def write_labels(spark: SparkSession, data_dir: str, segmented: DataFrame,
                 root: str | None = None) -> DataFrame:
    path = labels_path(spark, data_dir, root)
    refresh_table(segmented.select("customer_id", F.col("segment").cast("int")), path)
    return read_latest(spark, path)


def segment_labels(spark: SparkSession, data_dir: str, features: DataFrame, root: str | None = None) -> DataFrame:
    """The segmentation run's labels for this data folder, computing them when absent.

    Classifier jobs train on the segments of the latest segmentation run of the
    same data, as a training job reading the segments table would; a new
    segmentation run replaces them.
    """
    try:
        return read_latest(spark, labels_path(spark, data_dir, root))
    except FileNotFoundError:
        return write_labels(spark, data_dir, segment_customers(features)[0], root)


def labelled_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Customer features with the k-means segment as label."""
    features = _features(spark, data_dir)
    return features.join(segment_labels(spark, data_dir, features, root), "customer_id")


def _split(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    split = clf.stratified_split(labelled, "segment")
    rows = written(labelled.join(split.select("customer_id", "split"), "customer_id"), "split-features")
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def _train_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    train, test = _split(labelled_features(spark, data_dir))
    fit = clf.fit_model(name, train)
    return clf.prediction_table(fit, test)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_one(spark, data_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_one(spark, data_dir, "gradient_boosting")


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_one(spark, data_dir, "logistic_regression")


def _validated(train: DataFrame, folds: int, whole: bool) -> dict[str, tuple[clf.FittedModel | None, float, float]]:
    """Fit and cross-validate the models side by side: their many small jobs leave cores to each other."""
    with ThreadPoolExecutor(max_workers=len(clf.MODEL_NAMES)) as pool:
        return dict(zip(clf.MODEL_NAMES, pool.map(
            lambda n: clf.fit_and_validate(n, train, "segment", folds, whole=whole), clf.MODEL_NAMES)))


def cross_validate(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Mean and population deviation of accuracy over stratified folds of the training rows."""
    train, _ = _split(labelled_features(spark, data_dir))
    scores = _validated(train, folds, whole=False)
    return spark.createDataFrame([(n, m, s) for n, (_, m, s) in scores.items()],
                                 "model_name string, cv_mean double, cv_std double")


def segment_classifier_training(spark: SparkSession, data_dir: str, root: str | None = None,
                                folds: int = 5) -> DataFrame:
    """Fit the three classifiers on one split, keep the best on test accuracy and save it."""
    train, test = _split(labelled_features(spark, data_dir, root))
    validated = _validated(train, folds, whole=True)
    fits, cv = {n: v[0] for n, v in validated.items()}, {n: v[1:] for n, v in validated.items()}
    rows, metrics = [], {}
    for name in clf.MODEL_NAMES:
        fit = fits[name]
        train_acc, _ = clf.accuracy_and_f1(fit.predict(train, ["customer_id", "segment"]))
        test_acc, test_f1 = clf.accuracy_and_f1(fit.predict(test, ["customer_id", "segment"]))
        metrics[name] = (train_acc, test_acc, test_f1)
    best = max(clf.MODEL_NAMES, key=lambda n: (metrics[n][1], -clf.MODEL_NAMES.index(n)))
    for name in clf.MODEL_NAMES:
        tr, te, f1 = metrics[name]
        rows.append((name, tr, te, f1, cv[name][0], cv[name][1], name == best))
    chosen = fits[best]
    chosen.save(new_run(model_path(spark, data_dir, root)),
                {"test_accuracy": metrics[best][1], "test_f1": metrics[best][2]})
    refresh_table(clf.prediction_table(chosen, test).withColumn(
        "correct", F.col("true_segment") == F.col("predicted_segment")),
        table_path(spark, "holdout_predictions", root))
    refresh_table(_importance_frame(spark, chosen), table_path(spark, "feature_importance", root))
    return spark.createDataFrame(rows, "model_name string, train_accuracy double, "
                                       "test_accuracy double, test_f1_weighted double, "
                                       "cv_mean double, cv_std double, selected boolean")


def _importance_frame(spark: SparkSession, fit: clf.FittedModel) -> DataFrame:
    pairs = clf.feature_importance(fit)
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(pairs)],
                                 "rank int, feature string, importance double")


def model_path(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Where the classifier trained on this data folder is kept."""
    return table_path(spark, f"{MODEL_DIR}/{_tag(data_dir)}", root)


def saved_model(spark: SparkSession, data_dir: str, root: str | None = None):
    """The classifier trained on this data folder; trained and saved first when there is none."""
    path = latest_run(spark, model_path(spark, data_dir, root))
    if path is None:
        segment_classifier_training(spark, data_dir, root)
        path = latest_run(spark, model_path(spark, data_dir, root))
    return clf.load_model(spark, path)


def feature_importance(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The 17 features ranked by importance in the selected classifier."""
    fit, _ = saved_model(spark, data_dir, root)
    return _importance_frame(spark, fit)


def score_rows(fit: clf.FittedModel, meta: dict, rows: DataFrame, key: str) -> DataFrame:
    """Segment, class probabilities, confidence, model name and accuracy per row."""
    pred = fit.predict(rows, keep=[key])
    return pred.select(
        F.col(key).cast("bigint").alias("prospect_id"),
        F.col("prediction").cast("int").alias("segment"),
        clf.probabilities_map(fit.classes, F.col("probabilities")).alias("probabilities"),
        F.coalesce(F.col("confidence"), F.lit(1.0)).alias("confidence"),
        F.lit(meta["model_name"]).alias("model_name"),
        F.lit(float(meta["test_accuracy"])).alias("model_accuracy"))


def predict_segments(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Score every customer feature row with the saved classifier."""
    fit, meta = saved_model(spark, data_dir, root)
    return score_rows(fit, meta, customer_features_of(spark, data_dir), "customer_id")


def prospect_segment_scoring(spark: SparkSession, data_dir: str,
                             root: str | None = None) -> DataFrame:
    """Expand each prospect's seven values to 17 features and predict its segment; writes the result."""
    fit, meta = saved_model(spark, data_dir, root)
    expanded = feat.expand_partial_features(read_table(spark, data_dir, "prospects"))
    scored = score_rows(fit, meta, expanded, "prospect_id")
    path = table_path(spark, "scored_prospects", root)
    refresh_table(scored, path)
    return read_latest(spark, path)


def _anomaly_input(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    features = _features(spark, data_dir)
    scaled, _ = feat.standardize(features, feat.ANOMALY_FEATURES)
    return features, written(scaled, "scaled-features")


def isolation_forest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scaled = _anomaly_input(spark, data_dir)
    out = isolation_forest(scaled, feat.ANOMALY_FEATURES, 0.1)
    return out.select("customer_id", "anomaly_iso_forest", "anomaly_score_iso_forest")


def one_class_svm_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scaled = _anomaly_input(spark, data_dir)
    out = one_class_svm(scaled, feat.ANOMALY_FEATURES, nu=0.1)
    return out.select("customer_id", "anomaly_svm", "anomaly_score_svm")


def elliptic_envelope_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scaled = _anomaly_input(spark, data_dir)
    out = elliptic_envelope(scaled, feat.ANOMALY_FEATURES, 0.1, distance_col="robust_distance")
    return out.select("customer_id", "anomaly_elliptic", "robust_distance")


def detect_customers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Customer features and the three detectors' labels with their consensus."""
    features, scaled = _anomaly_input(spark, data_dir)
    f = feat.ANOMALY_FEATURES
    iso = isolation_forest(scaled, f, 0.1).select(
        "customer_id", "anomaly_iso_forest", "anomaly_score_iso_forest")
    svm = one_class_svm(scaled, f, nu=0.1).select(
        "customer_id", "anomaly_svm", "anomaly_score_svm")
    ell = elliptic_envelope(scaled, f, 0.1).select("customer_id", "anomaly_elliptic")
    votes = iso.join(svm, "customer_id").join(ell, "customer_id")
    return features, dv.anomaly_consensus(votes)


def customer_anomaly_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Three detectors at 10%, their votes and the two-of-three consensus; writes the results."""
    features, votes = detect_customers(spark, data_dir)
    path = table_path(spark, "customer_anomalies", root)
    refresh_table(features.join(votes, "customer_id"), path)
    written = read_latest(spark, path)
    scored = written.withColumn("score", F.col("anomaly_score_iso_forest"))
    refresh_table(dv.high_risk_customers(scored), table_path(spark, "high_risk_customers", root))
    return written.select("customer_id", "anomaly_iso_forest", "anomaly_svm", "anomaly_elliptic",
                          "anomaly_score_iso_forest", "anomaly_score_svm", "anomaly_consensus",
                          "is_anomaly")


FRAUD_FEATURES = ["amount_zscore", "delay_zscore", "is_weekend", "unusual_delay"]


def score_transactions(merged: DataFrame, contamination: float = 0.05) -> DataFrame:
    """Risk features, isolation-forest fraud flags and a 0-100 risk score per merged row.

    The merged rows are written once, since statistics and features read them several times.
    """
    risk = dv.transaction_risk_features(written(merged, "merged-payments"), keep_all=True)
    matrix = risk.select("*", *[feat.clean_value(F.col(c)).alias(f"_f_{c}") for c in FRAUD_FEATURES])
    names = [f"_f_{c}" for c in FRAUD_FEATURES]
    stats = feat.scaling_stats(matrix, names).first().asDict()
    scaled = feat.apply_scaling(matrix, stats, names, keep=[c for c in risk.columns])
    scored = isolation_forest(written(scaled, "risk-features"), names, contamination, label_col="fraud_prediction",
                              score_col="fraud_score")
    return dv.fraud_risk_score(scored).drop(*names)


def transaction_fraud_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Score every merged payment; writes scored and suspicious transactions."""
    scored = score_transactions(merged_payments(spark, data_dir))
    path = table_path(spark, "scored_transactions", root)
    refresh_table(scored, path)
    stored = read_latest(spark, path)
    refresh_table(dv.top_suspicious_transactions(stored, 50),
                  table_path(spark, "suspicious_transactions", root))
    return stored.select("payment_id", "customer_id", "fraud_score", "fraud_prediction",
                          "fraud_risk_score")


def segment_risk_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Segments, anomalies and transaction fraud of the same exports in one report per customer.

    Runs the three model jobs, joins what they wrote, and writes the report as CSV next to
    its rates per segment and its totals.
    """
    customer_segmentation_run(spark, data_dir, root)
    customer_anomaly_run(spark, data_dir, root)
    transaction_fraud_run(spark, data_dir, root)
    segments, anomalies, transactions = (
        read_latest(spark, table_path(spark, name, root))
        for name in ("customer_segments", "customer_anomalies", "scored_transactions"))
    risk = dv.combined_customer_risk(segments, anomalies.withColumn("score", F.col("anomaly_score_iso_forest")), transactions)
    details = segments.select("customer_id", "pca_1", "pca_2", "payment_delay_days_mean", "payment_id_count")
    path = table_path(spark, "segment_risk", root)
    refresh_table(risk.join(details, "customer_id").join(
        label_segments(segments).select("customer_id", "segment_name"), "customer_id"), path)
    combined = read_latest(spark, path)
    refresh_table(dv.anomaly_rate_by_segment(combined), table_path(spark, "segment_anomaly_rates", root))
    refresh_table(dv.combined_overview(combined), table_path(spark, "segment_risk_totals", root))
    report = combined.select(
        "customer_id", "segment", "segment_name", "pca_1", "pca_2", F.col("amount_sum").cast("double").alias("amount_sum"),
        F.col("payment_delay_days_mean").cast("double").alias("payment_delay_days_mean"),
        F.col("payment_id_count").cast("double").alias("payment_id_count"), "is_anomaly",
        F.col("score").alias("anomaly_score_iso_forest"), F.col("avg_risk").alias("avg_fraud_risk")).orderBy(
        F.col("anomaly_score_iso_forest").asc_nulls_last(), "customer_id")
    export_csv(report, table_path(spark, "segment_risk_report", root))
    return report


def transaction_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return dv.transaction_risk_features(merged_payments(spark, data_dir))

"""Lightweight MLlib models for the dashboard: expected CTR, checkout completion and session clustering."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.workspace import materialize, materialize_with_metrics, new_temp_path

# Round predictions so that floating-point differences from task completion order do not affect the output.
_DECIMALS = 6
_PATTERNS_PER_TASK = 100_000
# Categorical features for session clustering, covering acquisition and behavior.
_CLUSTER_FEATURES = {
    "device": "device",
    "traffic_source": "traffic_source",
    "browser": "browser",
    "country": "country",
    "visitor": "if(is_new, 'new', 'returning')",
    "stay": """CASE WHEN duration_s <= 1 THEN 'none' WHEN duration_s <= 10 THEN 'seconds'
                    WHEN duration_s <= 180 THEN 'short' ELSE 'long' END""",
    "reach": """CASE WHEN purchases > 0 THEN 'purchase' WHEN cart_additions > 0 THEN 'cart'
                     WHEN item_views > 0 THEN 'products' WHEN page_views > 1 THEN 'pages'
                     WHEN page_views = 1 THEN 'one page' ELSE 'no page' END""",
}


def predict_ctr(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add ``expected_ctr`` and ``click_gap`` (actual minus expected clicks) to each row of ``scoring_df``.

    CTR is modeled as a non-increasing function of position, fitted to ``training_df``. Page features are
    deliberately excluded, so consistent underperformance indicates an unappealing title, not a low rank.
    Training rows are first aggregated into narrow position buckets, giving at most a few hundred points.
    """
    log_position = F.log("avg_position")
    buckets, metrics = materialize_with_metrics(
        training_df.groupBy(F.round(log_position, 1).alias("log_position")).agg(
            F.sum("url_clicks").alias("clicks"),
            F.sum("impressions").alias("impressions"),
        ),
        "position-bands",
        rate=F.expr("(sum(clicks) + 0.5D) / (sum(impressions) + 1)"),
    )
    scoring_df = scoring_df.withColumn("log_position", log_position)
    if metrics["rate"] is None:
        predictions = scoring_df.withColumn("prediction", F.lit(0.5)).limit(0)
    else:
        # Additive smoothing: one pseudo-impression at the overall CTR keeps sparse buckets away from 0 and 1.
        smoothed_ctr = (F.col("clicks") + metrics["rate"]) / (F.col("impressions") + 1)
        regression = IsotonicRegression(
            featuresCol="log_position", weightCol="impressions", isotonic=False
        )
        predictions = regression.fit(
            buckets.withColumn("label", smoothed_ctr)
        ).transform(scoring_df)
    return (
        predictions.withColumn("expected_ctr", _clip_probability(F.col("prediction")))
        .withColumn("click_gap", F.expr("url_clicks - expected_ctr * impressions"))
        .drop("log_position", "prediction")
    )


def predict_completion(
    checkouts: DataFrame, attributes: Sequence[str], is_training: Column
) -> DataFrame:
    """Train on the checkouts matching ``is_training`` and return the rest with a ``completion_probability``.

    The model is a logistic regression. Feature hashing handles unseen values, and regularization
    shrinks the effect of rare values towards the average.
    """
    numeric_cols = (
        "item_views",
        "cart_additions",
        "cart_removals",
        "units",
        "seconds_browsing",
    )
    checkouts, metrics = materialize_with_metrics(
        checkouts, "checkouts", training=F.count_if(is_training)
    )
    if not metrics["training"]:
        return checkouts.withColumn("completion_probability", F.lit(0.5)).limit(0)

    log_features = {f"log_{column}": F.log1p(column) for column in numeric_cols}
    input_cols = [*attributes, "is_new", *log_features]
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=1 << 13
    )
    examples = hasher.transform(
        checkouts.withColumns(log_features | {"label": F.expr("double(completed)")})
    )
    regression = LogisticRegression(
        family="binomial",
        regParam=10 / metrics["training"],
        standardization=False,
        tol=1e-4,
    )
    # A freshly fitted model references its SparkSession and cannot be serialized to tasks. Save and reload to drop it.
    model_path = new_temp_path(checkouts.sparkSession, "checkout-model")
    regression.fit(examples.filter(is_training)).save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(
        examples.filter(~is_training)
    )
    probability = _clip_probability(vector_to_array(F.col("probability"))[1])
    return predictions.select(
        *checkouts.columns, probability.alias("completion_probability")
    )


def cluster_sessions(
    flagged_sessions: DataFrame, num_clusters: int = 12, seed: int = 1
) -> DataFrame:
    """Cluster sessions with k-means and return a summary of each cluster.

    The summary includes the mode of each feature and its share. A cluster is ``robot_like`` if nearly
    all its sessions are new visitors who bounce, and they either share one source, device and browser
    or mostly have no page view. ``unflagged_sessions`` counts those not flagged by the rule-based
    ``is_bot``, which is not a clustering feature. Sessions with identical features are aggregated
    first and clustered as one weighted point.
    """
    patterns, metrics = materialize_with_metrics(
        flagged_sessions.groupBy(
            *(F.expr(sql).alias(name) for name, sql in _CLUSTER_FEATURES.items())
        ).agg(
            F.count("*").alias("sessions"),
            F.count_if("engaged").alias("engaged"),
            F.count_if("converted").alias("converted"),
            F.count_if("is_bot").alias("flagged"),
        ),
        "session-patterns",
        patterns=F.count("*"),
    )
    if metrics["patterns"]:
        hasher = FeatureHasher(
            inputCols=list(_CLUSTER_FEATURES), outputCol="features", numFeatures=1 << 12
        )
        # Initial centroids are sampled by row position, so fix the partitioning and sort order for reproducibility.
        num_partitions = math.ceil(metrics["patterns"] / _PATTERNS_PER_TASK)
        points = hasher.transform(
            patterns.repartition(
                num_partitions, *_CLUSTER_FEATURES
            ).sortWithinPartitions(*_CLUSTER_FEATURES)
        )
        k_means = KMeans(
            k=num_clusters, seed=seed, weightCol="sessions", predictionCol="cluster_id"
        )
        assignments = materialize(
            k_means.fit(points).transform(points).drop("features"), "clusters"
        )
    else:
        assignments = patterns.withColumn("cluster_id", F.lit(0))
    return _describe_clusters(assignments)


def _describe_clusters(patterns: DataFrame) -> DataFrame:
    cluster_stats = patterns.groupBy("cluster_id").agg(
        F.expr("sum(sessions) AS session_count"),
        F.expr("sum(sessions - flagged) AS unflagged_sessions"),
        F.expr("sum(sessions - engaged) / sum(sessions) AS bounce_rate"),
        F.expr("sum(converted) / sum(sessions) AS conversion_rate"),
    )
    value_counts = (
        patterns.unpivot(
            ["cluster_id", "sessions"], list(_CLUSTER_FEATURES), "trait", "value"
        )
        .groupBy("cluster_id", "trait", "value")
        .agg(F.sum("sessions").alias("sessions"))
    )
    mode_sql = "max(struct(sessions, value)) FILTER (WHERE trait = '{0}') AS {0}"
    modes = value_counts.groupBy("cluster_id").agg(
        *(F.expr(mode_sql.format(name)) for name in _CLUSTER_FEATURES)
    )
    feature_exprs = [
        column
        for name in _CLUSTER_FEATURES
        for column in (
            f"{name}.value AS {name}",
            f"{name}.sessions / session_count AS {name}_share",
        )
    ]
    robot_like_sql = """bounce_rate >= 0.9 AND visitor = 'new' AND visitor_share >= 0.9
        AND (least(device_share, traffic_source_share, browser_share) >= 0.9
             OR reach = 'no page' AND reach_share >= 0.5)"""
    summary = cluster_stats.join(modes, "cluster_id").selectExpr(
        *cluster_stats.columns, *feature_exprs
    )
    return summary.withColumn("robot_like", F.expr(robot_like_sql))


def _clip_probability(prediction: Column) -> Column:
    """Clip the prediction to the open interval (0, 1) and round it."""
    epsilon = 10.0**-_DECIMALS
    return F.round(
        F.least(F.greatest(prediction, F.lit(epsilon)), F.lit(1 - epsilon)), _DECIMALS
    )

"""Page speed metrics from real-user monitoring (field) and synthetic tests (lab)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serpsmith.functions.dates import instant_in, utc_day
from serpsmith.functions.text import WHITESPACE_PATTERN, recode
from serpsmith.operators.ordering import (
    exact_median,
    exact_percentile,
    latest_per_key,
    top_k_per_group,
)
from serpsmith.operators.periods import explode_trailing_windows
from serpsmith.operators.skew import join_lookup
from serpsmith.settings import LabThresholds, Period, VitalThreshold
from serpsmith.workspace import materialize

LAB_PAGE_TYPES = ("home", "category", "product")
LAB_TIMINGS = ("fcp", "lcp", "tbt", "cls", "speed_index", "tti", "ttfb")
# Metrics available in both lab and field data.
LAB_AND_FIELD_METRICS = ("LCP", "FCP", "CLS", "TTFB")

_ORIGIN_METRIC_KEY = ["origin", "device", "metric"]
# A KLL sketch of this size has a rank error of about 0.3%.
_SKETCH_SIZE = 1_000


def clean_samples(samples: DataFrame, period: Period | None = None) -> DataFrame:
    """Return deduplicated samples with a device and a finite, non-negative reading. Pass only the columns needed."""
    valid_samples = samples.filter(
        "device IS NOT NULL AND reading >= 0 AND reading < double('Infinity')"
    )
    if period is not None:
        valid_samples = valid_samples.filter(instant_in("sampled_at", period))
    # Duplicates match on every column, and distinct() uses a hash aggregate where deduplicating by id would sort.
    return valid_samples.distinct()


def compute_origin_percentiles(samples: DataFrame) -> DataFrame:
    """Compute the exact ``p75`` and the ``sample_count`` per origin, device and metric."""
    return _compute_p75(samples, _ORIGIN_METRIC_KEY)


def compute_page_percentiles(samples: DataFrame, min_samples: int = 20) -> DataFrame:
    """Compute the exact ``p75`` per page, device and metric, falling back to the origin's below ``min_samples``.

    ``grain`` records which was used. Both are computed in one pass, with a null URL marking origin-level rows.
    """
    both_grains = samples.withColumn(
        "url", F.expr("explode(array_distinct(array(url, NULL)))")
    )
    percentiles = materialize(
        _compute_p75(both_grains, [*_ORIGIN_METRIC_KEY, "url"]), "percentiles"
    )
    origins = percentiles.filter("url IS NULL").selectExpr(
        *_ORIGIN_METRIC_KEY, "p75 AS origin_p75"
    )
    pages = percentiles.filter("url IS NOT NULL")
    has_min_samples = f"sample_count >= {min_samples:d}"
    return join_lookup(
        pages, origins, _ORIGIN_METRIC_KEY, "inner", spread_by=["url"]
    ).selectExpr(
        "origin",
        "url",
        "device",
        "metric",
        "sample_count",
        f"if({has_min_samples}, 'url', 'origin') AS grain",
        f"if({has_min_samples}, p75, origin_p75) AS p75",
    )


def rate_metric(value_col: str, threshold: VitalThreshold) -> Column:
    """Rate a metric as ``good``, ``needs_improvement`` or ``poor``. A null value gets a null rating."""
    value = F.col(value_col)
    is_good = (
        value <= threshold.good if threshold.good_inclusive else value < threshold.good
    )
    is_poor = (
        value >= threshold.poor if threshold.poor_inclusive else value > threshold.poor
    )
    return (
        F.when(is_good, "good")
        .when(is_poor, "poor")
        .when(value.isNotNull(), "needs_improvement")
    )


def assess_vitals(
    samples: DataFrame, thresholds: Sequence[VitalThreshold]
) -> DataFrame:
    """Rate each metric per origin and device, and set ``passed`` if all core metrics are good.

    ``passed`` is null if any core metric has no samples.
    """
    ratings = {
        threshold.metric: rate_metric("p75", threshold) for threshold in thresholds
    }
    core_metrics = [threshold.metric for threshold in thresholds if threshold.core]
    is_core = F.col("metric").isin(core_metrics)
    # Each window partition has at most one row per threshold.
    device_window = Window.partitionBy("origin", "device")
    all_measured = F.count_if(is_core).over(device_window) == len(core_metrics)
    all_good = F.count_if(is_core & (F.col("rating") == "good")).over(
        device_window
    ) == len(core_metrics)
    return (
        compute_origin_percentiles(samples.filter(F.col("metric").isin(*ratings)))
        .withColumn("rating", recode("metric", ratings))
        .withColumn("passed", F.when(all_measured, all_good))
    )


def compute_rolling_percentiles(samples: DataFrame, days: int) -> DataFrame:
    """Estimate the 75th percentile over a trailing window of ``days`` by merging daily KLL sketches."""
    daily_sketches = samples.groupBy(
        utc_day("sampled_at").alias("day"), *_ORIGIN_METRIC_KEY
    ).agg(
        F.count("*").alias("samples"),
        F.kll_sketch_agg_double("reading", _SKETCH_SIZE).alias("sketch"),
    )
    merged_sketch = F.kll_merge_agg_double("sketch", _SKETCH_SIZE)
    return (
        explode_trailing_windows(daily_sketches, "day", days)
        .groupBy("end_date", *_ORIGIN_METRIC_KEY)
        .agg(
            F.sum("samples").alias("sample_count"),
            F.kll_sketch_get_quantile_double(merged_sketch, F.lit(0.75)).alias(
                "approx_p75"
            ),
        )
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest successful lab run for each page and device."""
    return latest_per_key(
        runs.filter("timings IS NOT NULL"), ["url", "device"], ["run_at", "run_id"]
    )


def rate_lab_runs(runs: DataFrame, thresholds: Sequence[LabThresholds]) -> DataFrame:
    """Return each timing in the latest runs with its ``rating``, dropping those with no threshold for the device."""
    ratings = {
        profile.device: recode(
            "metric",
            {limit.metric: rate_metric("lab_value", limit) for limit in profile.limits},
        )
        for profile in thresholds
    }
    return (
        get_latest_runs(runs)
        .select("url", "device", "timings.*")
        .unpivot(["url", "device"], list(LAB_TIMINGS), "metric", "lab_value")
        .withColumn("rating", recode("device", ratings))
        .filter("rating IS NOT NULL AND NOT isnan(lab_value)")
    )


def compute_page_weight(runs: DataFrame) -> DataFrame:
    """Return the latest runs with request and byte totals, flagging equal mobile and desktop payload sizes.

    Transfers are summed within each row, so the arrays are never shuffled.
    """

    def is_non_webp_image(transfer: Column) -> Column:
        return transfer["mime"].rlike(r"(?i)\Aimage/(?!webp)")

    def sum_bytes(transfers: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        sizes = F.array_compact(transfers["size_bytes"])
        return F.coalesce(
            F.aggregate(sizes, zero, lambda total, size: total + size), zero
        )

    weight_columns = {
        "request_count": F.expr("coalesce(array_size(array_compact(transfers)), 0L)"),
        "total_bytes": sum_bytes(F.col("transfers")),
        "uncached_bytes": sum_bytes(F.filter("transfers", _is_uncached)),
        "non_webp_image_bytes": sum_bytes(F.filter("transfers", is_non_webp_image)),
    }
    desktop_bytes, mobile_bytes = (
        F.expr(
            f"max(if(device = '{device}', total_bytes, NULL)) OVER (PARTITION BY url)"
        )
        for device in ("desktop", "mobile")
    )
    page_weights = get_latest_runs(runs.withColumns(weight_columns).drop("transfers"))
    return page_weights.withColumn("same_payload", desktop_bytes == mobile_bytes)


def aggregate_asset_transfers(runs: DataFrame) -> DataFrame:
    """Return each asset's maximum size and blocking time in the latest runs, and whether it was ever uncached."""
    transfer = F.col("transfer")
    return (
        get_latest_runs(runs)
        .select(F.explode("transfers").alias("transfer"))
        .groupBy("transfer.asset_url")
        .agg(
            F.max(transfer["size_bytes"]).alias("max_size_bytes"),
            F.max(transfer["blocking_ms"]).alias("max_blocking_ms"),
            F.bool_or(_is_uncached(transfer)).alias("uncached"),
        )
    )


def rank_costliest_assets(runs: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` assets by size and by blocking time in the latest run for each page and device."""
    asset_costs = (
        get_latest_runs(runs)
        .select("url", "device", F.inline("transfers"))
        .filter("asset_url IS NOT NULL")
        .groupBy("url", "device", "asset_url")
        .agg(F.sum("size_bytes").alias("bytes"), F.sum("blocking_ms").alias("blocking"))
        .selectExpr(
            "url",
            "device",
            "asset_url",
            "stack(2, 'bytes', bytes, 'blocking', blocking) AS (ranked_by, amount)",
        )
        .filter("amount > 0")
    )
    group_cols = ["url", "device", "ranked_by"]
    ranked = top_k_per_group(
        asset_costs, group_cols, [F.desc("amount"), "asset_url"], k
    )
    return ranked.select(*group_cols, "rank_no", "asset_url", "amount")


def pivot_lab_results(runs: DataFrame) -> DataFrame:
    """Pivot the median score and timings by page type, with one row per device and metric."""
    metric_values = (
        runs.filter(
            F.col("timings").isNotNull() & F.col("page_type").isin(*LAB_PAGE_TYPES)
        )
        .selectExpr(
            "device", "page_type", "CAST(score AS double) AS score", "timings.*"
        )
        .unpivot(["device", "page_type"], ["score", *LAB_TIMINGS], "metric", "value")
    )
    return (
        exact_median(metric_values, ["device", "metric", "page_type"], "value")
        .groupBy("device", "metric")
        .agg(
            *(
                F.expr(
                    f"max(if(page_type = '{page_type}', median, NULL)) AS {page_type}_median"
                )
                for page_type in LAB_PAGE_TYPES
            ),
            F.sum("value_count").alias("value_count"),
        )
    )


def compare_lab_with_field(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Compare each page's median lab value with its origin's field p75. A ratio above 1 means field is worse."""
    page_key = ["origin", "url", "device"]
    metric_values = runs.select(
        *page_key,
        *(
            F.col(f"timings.{metric.lower()}").alias(metric)
            for metric in LAB_AND_FIELD_METRICS
        ),
    ).unpivot(page_key, list(LAB_AND_FIELD_METRICS), "metric", "value")
    lab_medians = exact_median(metric_values, [*page_key, "metric"], "value").filter(
        "value_count > 0"
    )
    field_percentiles = materialize(compute_origin_percentiles(samples), "percentiles")
    return join_lookup(
        lab_medians, field_percentiles, _ORIGIN_METRIC_KEY, "left", spread_by=["url"]
    ).selectExpr(
        *page_key,
        "metric",
        "median AS lab_value",
        "p75 AS field_p75",
        "try_divide(p75, median) AS field_to_lab",
    )


def audit_speed(
    page_weights: DataFrame, assessment: DataFrame, html_findings: DataFrame
) -> DataFrame:
    """Join each lab run's page weight with its origin's field assessment and the page's HTML speed findings."""
    field_results = assessment.groupBy("origin", "device").agg(
        F.expr("max(if(metric = 'LCP', p75, NULL)) AS field_lcp"),
        F.max("passed").alias("field_passed"),
    )
    field_results = materialize(field_results, "verdicts")
    return (
        join_lookup(
            page_weights, field_results, ["origin", "device"], "left", spread_by=["url"]
        )
        .join(html_findings, "url", "left")
        .selectExpr(
            "url",
            "device",
            "page_type",
            "score",
            "timings.lcp AS lab_lcp",
            "total_bytes",
            "uncached_bytes",
            "field_lcp",
            "field_passed",
            "blocking_total",
            "placeholder_images",
            "font_findings",
        )
    )


def compute_bounce_rate_by_speed(
    sessions: DataFrame, percentiles: DataFrame, threshold: VitalThreshold
) -> DataFrame:
    """Compute bounce and conversion rates by device and by the landing page's speed ``rating``."""
    join_keys = ["url", "device"]
    metric_percentiles = percentiles.filter(F.col("metric") == threshold.metric)
    page_ratings = top_k_per_group(metric_percentiles, join_keys, ["origin"], 1).select(
        *join_keys, "grain", rate_metric("p75", threshold).alias("rating")
    )
    # Pre-aggregate sessions per landing page to avoid join skew: the home page becomes one row per device.
    landing_totals = sessions.groupBy(
        F.substring_index("landing_page", "?", 1).alias("url"), "device"
    ).agg(
        F.expr("count(*) AS sessions"),
        F.expr("count_if(NOT engaged) AS bounces"),
        F.expr("count_if(converted) AS conversions"),
    )
    return (
        landing_totals.join(page_ratings, join_keys, "left")
        .fillna("unknown", ["grain", "rating"])
        .groupBy("device", "grain", "rating")
        .agg(
            F.expr("sum(sessions) AS session_count"),
            F.expr("sum(bounces) / sum(sessions) AS bounce_rate"),
            F.expr("sum(conversions) / sum(sessions) AS conversion_rate"),
        )
    )


def _compute_p75(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    column_renames = {"value_count": "sample_count", "percentile": "p75"}
    return exact_percentile(samples, by, "reading", 0.75).withColumnsRenamed(
        column_renames
    )


def _is_uncached(transfer: Column) -> Column:
    def has_directive(pattern: str) -> Column:
        padding = f"{WHITESPACE_PATTERN}*"
        is_match = transfer["cache_control"].rlike(
            rf"(?i)(?:\A|,){padding}(?:{pattern}){padding}(?:,|\z)"
        )
        return F.coalesce(is_match, F.lit(False))

    return ~has_directive("max-age=0*+[1-9][0-9]*+") | has_directive(
        "no-store|no-cache"
    )

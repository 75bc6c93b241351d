"""Deduplicate the search engine's restated reports into a fact table and analyse search performance.

Click-through rate (CTR) is always total clicks divided by total impressions, and position is always weighted by
impressions. Both are null when there are no impressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serpsmith.functions import urls
from serpsmith.functions.dates import day_in
from serpsmith.functions.issues import format_issue_codes
from serpsmith.functions.text import recode
from serpsmith.operators.ordering import (
    latest_per_key,
    top_k_per_group,
    add_global_rank,
    add_running_totals,
)
from serpsmith.operators.skew import join_lookup
from serpsmith.settings import Period, Shop

FACT_KEY = ("search_date", "url", "search_query")
FACT_SCHEMA = """
    row_id bigint, search_date date, url string, search_query string, url_clicks bigint,
    impressions bigint, avg_position double, segment string, exported_at timestamp"""
PAGE_TYPES = ("home", "product", "category", "geo", "cms")

# Round positions before ranking so that floating-point summation order cannot break ties.
_POSITION_DECIMALS = 8


def is_valid_report_row() -> Column:
    """Check that clicks, impressions and position are non-null and in range. Invalid rows never replace a fact."""
    return F.expr(
        """coalesce(url_clicks BETWEEN 0 AND impressions
                    AND avg_position >= 1 AND avg_position < double('Infinity'), false)"""
    )


def filter_web_rows(report: DataFrame, shop: Shop) -> DataFrame:
    """Return the report's valid web search rows, projected to the fact schema."""
    return report.filter(
        (F.col("search_type") == "web") & is_valid_report_row()
    ).select(
        "row_id",
        *FACT_KEY,
        "url_clicks",
        "impressions",
        "avg_position",
        urls.classify_content_segment("url", shop).alias("segment"),
        "exported_at",
    )


def dedupe_report_rows(df: DataFrame) -> DataFrame:
    """Keep the latest exported row per day, URL and query. Restatements replace earlier rows and are never summed."""
    return latest_per_key(df, FACT_KEY, ["exported_at", "row_id"])


def get_shop_facts(report: DataFrame, shop: Shop) -> DataFrame:
    """Return the latest facts, excluding the blog. Filters on day, URL or query are still pushed down to the scan."""
    return dedupe_report_rows(
        filter_web_rows(report, shop).filter(F.col("segment") == urls.ECOMMERCE)
    )


def aggregate_search_metrics(facts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute fact count, clicks, impressions, CTR, average position and distinct query count per group."""
    return facts.groupBy(*group_cols).agg(
        F.expr("count(*) AS fact_count"),
        F.expr("sum(url_clicks) AS url_clicks"),
        F.expr("sum(impressions) AS impressions"),
        F.expr("try_divide(sum(url_clicks), sum(impressions)) AS ctr"),
        F.expr(
            "try_divide(sum(avg_position * impressions), sum(impressions)) AS avg_position"
        ),
        F.expr("count(DISTINCT search_query) AS query_count"),
    )


def compute_watchlist_metrics(
    facts: DataFrame, watchlist: DataFrame, **periods: Period
) -> DataFrame:
    """Compute metrics for each watchlist URL or query in each named period. Periods may overlap.

    ``watchlist`` must have exactly one column, the join key. Entries without matching facts are kept.
    """
    (key,) = watchlist.columns
    watchlist = watchlist.distinct()
    matched_facts = join_lookup(
        facts, watchlist, [key], "left_semi", spread_by=["row_id"]
    )
    period_sums = watchlist.join(
        _sum_by_period(matched_facts, key, periods), key, "left"
    )
    return period_sums.select(key, *_period_metrics(periods))


def measure_impact(
    master: DataFrame, facts: DataFrame, before: Period, after: Period
) -> DataFrame:
    """Compare performance before and after publishing, for rewritten pages and other pages of the same type.

    ``ctr_lift`` is the CTR growth of the rewritten pages divided by that of the other pages,
    which controls for seasonality and search engine changes that affect all pages equally.
    """
    periods = {"before": before, "after": after}
    period_sums = _sum_by_period(facts, "url", periods)
    ctr_growth = F.try_divide("after_ctr", "before_ctr")
    is_written = F.col("cohort") == "written"
    # Each window partition holds the two cohorts of one URL type.
    control_growth = F.max(F.when(~is_written, ctr_growth)).over(
        Window.partitionBy("url_type")
    )
    return (
        master.join(period_sums, "url", "left")
        .groupBy(
            "url_type", F.expr("if(status = 'written', 'written', 'other') AS cohort")
        )
        .agg(
            F.count("*").alias("url_count"),
            *(F.sum(name).alias(name) for name in period_sums.columns[1:]),
        )
        .select("url_type", "cohort", "url_count", *_period_metrics(periods))
        .withColumn(
            "ctr_lift", F.when(is_written, F.try_divide(ctr_growth, control_growth))
        )
    )


def rank_by_position(facts: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` URLs and the top ``k`` queries by average position. A lower position is better."""
    unpivoted = facts.withColumn("query", F.col("search_query")).unpivot(
        ["search_query", "url_clicks", "impressions", "avg_position"],
        ["url", "query"],
        "dimension",
        "dimension_value",
    )
    metrics = _aggregate_with_impressions(
        unpivoted.filter("dimension_value IS NOT NULL"), "dimension", "dimension_value"
    )
    order_by = ["avg_position", F.desc("impressions"), "dimension_value"]
    return top_k_per_group(metrics, ["dimension"], order_by, k).select(
        "dimension",
        "rank_no",
        "dimension_value",
        "url_clicks",
        "impressions",
        "avg_position",
    )


def find_opportunities(
    facts: DataFrame,
    k: int = 100,
    invisible_position: float = 50,
    high_impressions: int = 100,
    low_ctr: float = 0.01,
    high_ctr: float = 0.2,
) -> DataFrame:
    """Return the top ``k`` pages by impressions per opportunity type: poor ranking, low CTR or low exposure."""
    has_high_impressions = F.col("impressions") >= high_impressions
    ctr = F.col("ctr")
    opportunity = (
        F.when(
            (F.col("url_clicks") == 0) & (F.col("avg_position") > invisible_position),
            "invisible",
        )
        .when(has_high_impressions & (ctr < low_ctr), "low_ctr")
        .when(~has_high_impressions & (ctr >= high_ctr), "low_exposure")
    )
    pages = (
        _aggregate_with_impressions(facts, "url")
        .withColumn("opportunity", opportunity)
        .filter("opportunity IS NOT NULL")
    )
    return top_k_per_group(
        pages, ["opportunity"], [F.desc("impressions"), "url"], k
    ).select(
        "opportunity",
        "rank_no",
        "url",
        "url_clicks",
        "impressions",
        "ctr",
        "avg_position",
    )


def compute_click_concentration(facts: DataFrame, shop: Shop) -> DataFrame:
    """Rank all URLs by clicks and compute their individual, cumulative and page type share of total clicks."""
    clicks = F.col("url_clicks")
    pages = (
        facts.groupBy("url")
        .agg(F.sum(clicks).alias("url_clicks"))
        .withColumn("page_type", urls.page_type(urls.url_path("url"), shop))
    )
    clicks_by_type = {
        page_type: F.when(F.col("page_type") == page_type, clicks)
        for page_type in PAGE_TYPES
    }
    ranked = add_running_totals(
        pages, [clicks.desc(), "url"], rank_no=F.lit(1), clicks=clicks, **clicks_by_type
    )
    page_type_total = recode(
        "page_type",
        {page_type: F.col(f"{page_type}_total") for page_type in PAGE_TYPES},
    )
    return ranked.select(
        "url",
        "page_type",
        "url_clicks",
        "rank_no",
        F.try_divide(clicks, "clicks_total").alias("click_share"),
        F.try_divide("clicks", "clicks_total").alias("cumulative_share"),
        F.try_divide(page_type_total, "clicks_total").alias("page_type_share"),
    )


def find_cannibalisation(facts: DataFrame, shop: Shop) -> DataFrame:
    """Return queries with impressions on multiple pages, along with their top two pages by impressions."""
    pages = aggregate_search_metrics(
        facts.filter("search_query IS NOT NULL AND impressions > 0"),
        "search_query",
        urls.url_key("url", shop).alias("url_key"),
    ).select("search_query", "url_key", "url_clicks", "impressions")
    query_totals = pages.groupBy("search_query").agg(
        F.count("*").alias("page_count"),
        F.sum("url_clicks").alias("url_clicks"),
        F.sum("impressions").alias("impressions"),
    )
    # url_clicks never affects the order, but makes both branches read the same columns and reuse one shuffle.
    order_by = [F.desc("impressions"), "url_key", "url_clicks"]
    top_pages = (
        top_k_per_group(pages, ["search_query"], order_by, 2)
        .groupBy("search_query")
        .agg(
            F.min_by("url_key", "rank_no").alias("top_url_key"),
            F.max_by("url_key", "rank_no").alias("second_url_key"),
            F.max("impressions").alias("top_impressions"),
        )
    )
    return (
        query_totals.filter("page_count > 1")
        .join(top_pages, "search_query")
        .withColumn("top_share", F.col("top_impressions") / F.col("impressions"))
        .drop("top_impressions")
    )


def prioritise_repairs(
    issue_rows: DataFrame, facts: DataFrame, shop: Shop
) -> DataFrame:
    """Rank all non-blog pages that have issues by search impressions."""
    url_key = urls.url_key("url", shop).alias("url_key")
    pages_with_issues = (
        issue_rows.groupBy(url_key)
        .agg(
            # The collected set is bounded: there are only six issue codes.
            format_issue_codes(F.collect_set("issue")).alias("issue"),
            F.count_distinct("url").alias("address_count"),
        )
        .filter((F.col("url_key") != "") & ~F.col("url_key").contains(shop.blog_marker))
    )
    with_traffic = pages_with_issues.join(
        _aggregate_page_traffic(facts, shop), "url_key", "left"
    ).fillna(0)
    return add_global_rank(with_traffic, [F.desc("impressions"), "url_key"])


def compute_landing_page_value(
    facts: DataFrame, sessions: DataFrame, shop: Shop
) -> DataFrame:
    """Join each page's search traffic with the count, revenue and bounce rate of the sessions that landed on it."""
    session_metrics = sessions.groupBy(
        urls.url_key("landing_page", shop).alias("url_key")
    ).agg(
        F.expr("count(*) AS session_count"),
        F.expr("sum(revenue) AS revenue"),
        F.expr("count_if(NOT engaged) / count(*) AS bounce_rate"),
    )
    return (
        _aggregate_page_traffic(facts, shop)
        .join(session_metrics, "url_key", "full")
        .fillna(0, ["url_clicks", "impressions", "session_count", "revenue"])
        .withColumn("revenue", F.col("revenue").cast("decimal(28,2)"))
    )


def _aggregate_page_traffic(facts: DataFrame, shop: Shop) -> DataFrame:
    page_metrics = aggregate_search_metrics(
        facts, urls.url_key("url", shop).alias("url_key")
    )
    return page_metrics.select("url_key", "url_clicks", "impressions")


def _aggregate_with_impressions(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate metrics for groups with at least one impression, rounding the position for stable comparisons."""
    metrics = aggregate_search_metrics(facts, *group_cols).filter("impressions > 0")
    return metrics.withColumn(
        "avg_position", F.round("avg_position", _POSITION_DECIMALS)
    )


def _sum_by_period(facts: DataFrame, key: str, periods: dict[str, Period]) -> DataFrame:
    """Compute the per-key sums that :func:`_period_metrics` needs. They are additive and can be rolled up further."""
    measures = {
        "clicks": F.col("url_clicks"),
        "impressions": F.col("impressions"),
        "weighted": F.col("avg_position") * F.col("impressions"),
    }
    date_range = Period(
        min(p.first for p in periods.values()), max(p.last for p in periods.values())
    )
    sum_exprs = [
        F.sum(F.when(day_in("search_date", period), value)).alias(f"{name}_{measure}")
        for name, period in periods.items()
        for measure, value in measures.items()
    ]
    return facts.filter(day_in("search_date", date_range)).groupBy(key).agg(*sum_exprs)


def _period_metrics(periods: dict[str, Period]) -> list[Column]:
    return [
        F.expr(metric)
        for name in periods
        for metric in (
            f"coalesce({name}_clicks, 0) AS {name}_clicks",
            f"coalesce({name}_impressions, 0) AS {name}_impressions",
            f"try_divide({name}_clicks, {name}_impressions) AS {name}_ctr",
            f"try_divide({name}_weighted, {name}_impressions) AS {name}_position",
        )
    ]

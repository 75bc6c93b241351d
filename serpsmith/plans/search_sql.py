"""DuckDB SQL equivalents of the search reports, using the default settings."""

from serpsmith.plans.metadata_sql import ISSUE_ROWS_SQL, url_key
from serpsmith.plans.traffic_sql import SESSIONS

CURRENT_PERIOD_FILTER = "search_date BETWEEN '2026-05-04' AND '2026-05-28'"
APRIL_FILTER = "search_date BETWEEN '2026-04-01' AND '2026-04-30'"
MARCH_FILTER = "search_date BETWEEN '2026-03-01' AND '2026-03-31'"
SUM_METRICS_SQL = "CAST(sum(url_clicks) AS BIGINT) AS url_clicks, CAST(sum(impressions) AS BIGINT) AS impressions"
CTR_SQL = "sum(url_clicks) / nullif(sum(impressions), 0)"
WEIGHTED_POSITION_SQL = "sum(avg_position * impressions) / nullif(sum(impressions), 0)"


def period_metrics_sql(prefix: str, period_filter: str) -> str:
    impressions = f"sum(impressions) FILTER ({period_filter})"
    return f"""
        CAST(coalesce(sum(url_clicks) FILTER ({period_filter}), 0) AS BIGINT) AS {prefix}_clicks,
        CAST(coalesce({impressions}, 0) AS BIGINT) AS {prefix}_impressions,
        sum(url_clicks) FILTER ({period_filter}) / nullif({impressions}, 0) AS {prefix}_ctr,
        sum(avg_position * impressions) FILTER ({period_filter}) / nullif({impressions}, 0) AS {prefix}_position"""


def build_tracked_report_sql(kind: str, key_col: str, baseline_filter: str) -> str:
    return f"""
    SELECT {key_col}, {period_metrics_sql("current", CURRENT_PERIOD_FILTER)}, {period_metrics_sql("baseline", baseline_filter)}
    FROM (SELECT DISTINCT watched AS {key_col} FROM watchlist WHERE kind = '{kind}')
    LEFT JOIN {ECOMMERCE_FACTS} USING ({key_col})
    GROUP BY {key_col}"""


SEARCH_FACT_LOAD_SQL = """
SELECT DISTINCT ON (search_date, url, search_query)
       row_id, search_date, url, search_query, url_clicks, impressions, avg_position,
       if(contains(url, '/blog/'), 'Blog', 'Ecommerce') AS segment
FROM search_daily
WHERE search_type = 'web' AND url_clicks >= 0 AND url_clicks <= impressions
  AND isfinite(avg_position) AND avg_position >= 1
ORDER BY exported_at DESC, row_id DESC
"""

ECOMMERCE_FACTS = (
    f"(SELECT * FROM ({SEARCH_FACT_LOAD_SQL}) WHERE segment = 'Ecommerce')"
)
URL_SEARCH_TOTALS = f"(SELECT {url_key('url')} AS url_key, {SUM_METRICS_SQL} FROM {ECOMMERCE_FACTS} WHERE {CURRENT_PERIOD_FILTER} GROUP BY 1)"

SEARCH_KPIS_SQL = f"""
SELECT url, CAST(date_trunc('month', search_date) AS DATE) AS month_start, {SUM_METRICS_SQL}, {CTR_SQL} AS ctr,
       {WEIGHTED_POSITION_SQL} AS avg_position, count(DISTINCT search_query) AS query_count
FROM {ECOMMERCE_FACTS} GROUP BY 1, 2
"""

TRACKED_URL_REPORT_SQL = build_tracked_report_sql("url", "url", APRIL_FILTER)

TRACKED_QUERY_REPORT_SQL = build_tracked_report_sql(
    "query", "search_query", MARCH_FILTER
)

BEST_POSITIONS_SQL = f"""
WITH placed AS (
    SELECT 'url' AS dimension, url AS dimension_value, {SUM_METRICS_SQL}, round({WEIGHTED_POSITION_SQL}, 8) AS avg_position
    FROM {ECOMMERCE_FACTS} WHERE {CURRENT_PERIOD_FILTER} GROUP BY url
    UNION ALL
    SELECT 'query', search_query, {SUM_METRICS_SQL}, round({WEIGHTED_POSITION_SQL}, 8)
    FROM {ECOMMERCE_FACTS} WHERE {CURRENT_PERIOD_FILTER} AND search_query IS NOT NULL GROUP BY search_query)
SELECT dimension,
       CAST(row_number() OVER (PARTITION BY dimension
                               ORDER BY avg_position, impressions DESC, dimension_value) AS INT) AS rank_no,
       dimension_value, url_clicks, impressions, avg_position
FROM placed WHERE impressions > 0 QUALIFY rank_no <= 100
"""

SEARCH_OPPORTUNITIES_SQL = f"""
WITH pages AS (
    SELECT url, {SUM_METRICS_SQL}, {CTR_SQL} AS ctr, round({WEIGHTED_POSITION_SQL}, 8) AS avg_position
    FROM {ECOMMERCE_FACTS} WHERE {CURRENT_PERIOD_FILTER} GROUP BY url),
classed AS (
    SELECT *, CASE WHEN url_clicks = 0 AND avg_position > 50 THEN 'invisible'
                   WHEN impressions >= 100 AND ctr < 0.01 THEN 'low_ctr'
                   WHEN impressions < 100 AND ctr >= 0.2 THEN 'low_exposure' END AS opportunity
    FROM pages)
SELECT opportunity,
       CAST(row_number() OVER (PARTITION BY opportunity ORDER BY impressions DESC, url) AS INT) AS rank_no,
       url, url_clicks, impressions, ctr, avg_position
FROM classed WHERE opportunity IS NOT NULL QUALIFY rank_no <= 100
"""

CLICK_CONCENTRATION_SQL = rf"""
WITH pages AS (
    SELECT url, CAST(sum(url_clicks) AS BIGINT) AS url_clicks,
           regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1) AS with_parameters,
           rtrim(regexp_replace(with_parameters, ';[^/]*$', ''), '/') AS path,
           CASE WHEN path IN ('', '/es', '/ca') THEN 'home' WHEN contains(path, '/geo/') THEN 'geo'
                WHEN regexp_matches(path, '(^|/)[0-9]+-[^/]*\.html$') THEN 'product'
                WHEN regexp_matches(path, '(^|/)[0-9]+-[^/]*$') THEN 'category' ELSE 'cms' END AS page_type
    FROM {ECOMMERCE_FACTS} GROUP BY url)
SELECT url, page_type, url_clicks, row_number() OVER ranking AS rank_no,
       url_clicks / nullif(sum(url_clicks) OVER (), 0) AS click_share,
       sum(url_clicks) OVER ranking / nullif(sum(url_clicks) OVER (), 0) AS cumulative_share,
       sum(url_clicks) OVER (PARTITION BY page_type) / nullif(sum(url_clicks) OVER (), 0) AS page_type_share
FROM pages WINDOW ranking AS (ORDER BY url_clicks DESC, url)
"""

QUERY_CANNIBALISATION_SQL = f"""
WITH pages AS (
    SELECT search_query, {url_key("url")} AS url_key, {SUM_METRICS_SQL}
    FROM {ECOMMERCE_FACTS} WHERE search_query IS NOT NULL AND impressions > 0 GROUP BY 1, 2)
SELECT search_query, count(*) AS page_count, {SUM_METRICS_SQL},
       list(url_key ORDER BY impressions DESC, url_key)[1] AS top_url_key,
       list(url_key ORDER BY impressions DESC, url_key)[2] AS second_url_key,
       max(impressions) / sum(impressions) AS top_share
FROM pages GROUP BY search_query HAVING count(*) >= 2
"""

METADATA_IMPACT_SQL = f"""
WITH cohorts AS (
    SELECT url_type, if(status = 'written', 'written', 'other') AS cohort, count(DISTINCT seq) AS url_count,
           {period_metrics_sql("before", MARCH_FILTER)}, {period_metrics_sql("after", CURRENT_PERIOD_FILTER)}
    FROM master_urls LEFT JOIN {ECOMMERCE_FACTS} USING (url) GROUP BY 1, 2)
SELECT own.*, own.after_ctr / nullif(own.before_ctr, 0)
              / nullif(other.after_ctr / nullif(other.before_ctr, 0), 0) AS ctr_lift
FROM cohorts AS own
LEFT JOIN cohorts AS other
    ON other.url_type = own.url_type AND own.cohort = 'written' AND other.cohort = 'other'
"""

REPAIR_PRIORITY_SQL = f"""
WITH faulty AS (
    SELECT {url_key("url")} AS url_key, string_agg(DISTINCT issue, ',' ORDER BY issue) AS issue,
           count(DISTINCT url) AS address_count
    FROM ({ISSUE_ROWS_SQL}) GROUP BY 1)
SELECT faulty.*, coalesce(url_clicks, 0) AS url_clicks, coalesce(impressions, 0) AS impressions,
       row_number() OVER (ORDER BY coalesce(impressions, 0) DESC, url_key) AS rank_no
FROM faulty LEFT JOIN {URL_SEARCH_TOTALS} USING (url_key)
WHERE url_key <> '' AND NOT contains(url_key, '/blog/')
"""

LANDING_PAGE_VALUE_SQL = f"""{SESSIONS},
visits AS (
    SELECT {url_key("landing_page")} AS url_key, count(*) AS landings, sum(takings) AS takings,
           avg(CAST(NOT engaged AS INT)) AS bounce_rate
    FROM shop_sessions
    WHERE session_date BETWEEN '2026-05-04' AND '2026-05-28' AND landing_page <> '(not set)' GROUP BY 1)
SELECT url_key, coalesce(url_clicks, 0) AS url_clicks, coalesce(impressions, 0) AS impressions,
       coalesce(landings, 0) AS session_count, CAST(coalesce(takings, 0) AS DECIMAL(28, 2)) AS revenue,
       bounce_rate
FROM {URL_SEARCH_TOTALS} FULL JOIN visits USING (url_key)
"""

"""DuckDB SQL equivalents of the page speed reports that need no HTML, using the default settings."""

from serpsmith.plans.metadata_sql import strip_whitespace
from serpsmith.plans.traffic_sql import SESSIONS

VALID_SAMPLES = """(
    SELECT DISTINCT *, CAST(sampled_at AT TIME ZONE 'UTC' AS DATE) AS sample_date FROM vitals_samples
    WHERE device IS NOT NULL AND isfinite(reading) AND reading >= 0)"""
FIELD_SAMPLES = f"(SELECT * FROM {VALID_SAMPLES} WHERE sample_date BETWEEN '2026-04-13' AND '2026-05-10')"
LATEST_RUNS = """(
    SELECT DISTINCT ON (url, device) * FROM lab_runs WHERE timings IS NOT NULL
    ORDER BY run_at DESC, run_id DESC)"""
LATEST_RUN_TRANSFERS = (
    f"(SELECT run_id, url, device, unnest(transfers) AS transfer FROM {LATEST_RUNS})"
)


def percentile_sql(percent: int) -> str:
    return f"list(reading ORDER BY reading)[(count(*) * {percent} + 99) // 100]"


FIELD_VITALS_P75_SQL = f"""
WITH per_page AS (
    SELECT origin, url, device, metric, count(*) AS sample_count, {percentile_sql(75)} AS own
    FROM {FIELD_SAMPLES} WHERE url IS NOT NULL GROUP BY origin, url, device, metric),
per_origin AS (
    SELECT origin, device, metric, {percentile_sql(75)} AS overall
    FROM {FIELD_SAMPLES} GROUP BY origin, device, metric)
SELECT origin, url, device, metric, sample_count, if(sample_count >= 20, 'url', 'origin') AS grain,
       if(sample_count >= 20, own, overall) AS p75
FROM per_page JOIN per_origin USING (origin, device, metric)
"""

VITALS_ASSESSMENT_SQL = f"""
WITH measured AS (
    SELECT origin, device, metric, count(*) AS sample_count, {percentile_sql(75)} AS p75
    FROM {FIELD_SAMPLES} GROUP BY origin, device, metric),
rated AS (
    SELECT measured.*, CASE WHEN p75 < good OR p75 = good AND metric NOT IN ('LCP', 'TTFB') THEN 'good'
                            WHEN p75 > poor THEN 'poor' ELSE 'needs_improvement' END AS rating
    FROM measured
    JOIN (VALUES ('LCP', 2500, 4000), ('INP', 200, 500), ('CLS', 0.1, 0.25), ('FCP', 1800, 3000),
                 ('TTFB', 800, 1800)) AS limits(metric, good, poor) USING (metric)),
verdicts AS (
    SELECT origin, device, bool_and(rating = 'good') AS passed
    FROM rated WHERE metric IN ('LCP', 'INP', 'CLS') GROUP BY origin, device HAVING count(*) = 3)
SELECT * FROM rated LEFT JOIN verdicts USING (origin, device)
"""

PAGE_WEIGHT_SQL = f"""
WITH requests AS (
    SELECT run_id, transfer.size_bytes AS size, lower(transfer.mime) AS mime,
           [{strip_whitespace("part")} FOR part IN string_split(lower(transfer.cache_control), ',')] AS directives
    FROM {LATEST_RUN_TRANSFERS} WHERE transfer IS NOT NULL),
judged AS (
    SELECT *, coalesce(
        len([part FOR part IN directives IF regexp_full_match(part, 'max-age=[0-9]*[1-9][0-9]*')]) > 0
        AND NOT list_has_any(directives, ['no-store', 'no-cache']), false) AS cacheable
    FROM requests),
weights AS (
    SELECT url, device, run_id, count(cacheable) AS request_count,
           CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes,
           CAST(coalesce(sum(size) FILTER (NOT cacheable), 0) AS BIGINT) AS uncached_bytes,
           CAST(coalesce(sum(size) FILTER (mime LIKE 'image/%' AND mime NOT LIKE 'image/webp%'), 0)
                AS BIGINT) AS non_webp_image_bytes
    FROM {LATEST_RUNS} LEFT JOIN judged USING (run_id) GROUP BY url, device, run_id)
SELECT weights.*, desktop.total_bytes = mobile.total_bytes AS same_payload
FROM weights
LEFT JOIN weights AS desktop ON desktop.url = weights.url AND desktop.device = 'desktop'
LEFT JOIN weights AS mobile ON mobile.url = weights.url AND mobile.device = 'mobile'
"""

TOP_ASSET_OFFENDERS_SQL = f"""
WITH amounts AS (
    SELECT url, device, transfer.asset_url AS asset_url, sum(transfer.size_bytes) AS bytes,
           sum(transfer.blocking_ms) AS blocking
    FROM {LATEST_RUN_TRANSFERS} WHERE transfer.asset_url IS NOT NULL GROUP BY 1, 2, 3)
SELECT url, device, ranked_by,
       CAST(row_number() OVER (PARTITION BY url, device, ranked_by
                               ORDER BY amount DESC, asset_url) AS INT) AS rank_no,
       asset_url, CAST(amount AS BIGINT) AS amount
FROM amounts UNPIVOT (amount FOR ranked_by IN (bytes, blocking))
WHERE amount > 0 QUALIFY rank_no <= 3
"""

LAB_VALUES = """(
    SELECT origin, url, device, page_type, metric, if(isnan(measured), NULL, measured) AS amount
    FROM (SELECT origin, url, device, page_type, CAST(score AS DOUBLE) AS score, timings.*
          FROM lab_runs WHERE timings IS NOT NULL)
    UNPIVOT INCLUDE NULLS (measured FOR metric IN (score, fcp, lcp, tbt, cls, speed_index, tti, ttfb)))"""

LAB_MATRIX_SQL = f"""
SELECT device, metric, median(amount) FILTER (page_type = 'home') AS home_median,
       median(amount) FILTER (page_type = 'category') AS category_median,
       median(amount) FILTER (page_type = 'product') AS product_median, count(amount) AS value_count
FROM {LAB_VALUES} WHERE page_type IN ('home', 'category', 'product') GROUP BY device, metric
"""

LAB_RATINGS_SQL = f"""
SELECT url, device, metric, lab_value,
       CASE WHEN lab_value <= good THEN 'good' WHEN lab_value <= poor THEN 'needs_improvement' ELSE 'poor'
       END AS rating
FROM (SELECT url, device, timings.* FROM {LATEST_RUNS})
UNPIVOT (lab_value FOR metric IN (fcp, lcp, tbt, cls, speed_index))
JOIN (VALUES ('mobile', 'fcp', 1800, 3000), ('desktop', 'fcp', 900, 1600),
             ('mobile', 'lcp', 2500, 4000), ('desktop', 'lcp', 1200, 2400),
             ('mobile', 'tbt', 200, 600), ('desktop', 'tbt', 150, 350),
             ('mobile', 'cls', 0.1, 0.25), ('desktop', 'cls', 0.1, 0.25),
             ('mobile', 'speed_index', 3400, 5800), ('desktop', 'speed_index', 1300, 2300)
     ) AS limits(device, metric, good, poor) USING (device, metric)
WHERE NOT isnan(lab_value)
"""

LAB_FIELD_GAP_SQL = f"""
WITH lab AS (
    SELECT origin, url, device, upper(metric) AS metric, median(amount) AS lab_value
    FROM {LAB_VALUES} WHERE amount IS NOT NULL AND metric IN ('lcp', 'fcp', 'cls', 'ttfb') GROUP BY ALL)
SELECT lab.*, p75 AS field_p75, p75 / nullif(lab_value, 0) AS field_to_lab
FROM lab LEFT JOIN ({VITALS_ASSESSMENT_SQL}) USING (origin, device, metric)
"""

BOUNCE_BY_SPEED_SQL = f"""{SESSIONS},
speeds AS (
    SELECT DISTINCT ON (url, device) * FROM ({FIELD_VITALS_P75_SQL}) WHERE metric = 'LCP' ORDER BY origin)
SELECT shop_sessions.device, coalesce(grain, 'unknown') AS grain,
       CASE WHEN p75 IS NULL THEN 'unknown' WHEN p75 < 2500 THEN 'good' WHEN p75 > 4000 THEN 'poor'
            ELSE 'needs_improvement' END AS lcp_rating,
       count(*) AS session_count, avg(CAST(NOT engaged AS INT)) AS bounce_rate,
       avg(CAST(converted AS INT)) AS conversion_rate
FROM shop_sessions
LEFT JOIN speeds ON url = split_part(landing_page, '?', 1) AND speeds.device = shop_sessions.device
WHERE session_date BETWEEN '2026-04-13' AND '2026-05-10'
GROUP BY 1, 2, 3
"""

# Exact percentiles that give the lower and upper bounds for rolling_vitals_approx.
ROLLING_VITALS_BOUNDS_SQL = f"""
WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(sample_date), max(sample_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM {VALID_SAMPLES})
SELECT day AS end_date, origin, device, metric, count(*) AS sample_count,
       {percentile_sql(73)} AS p73, {percentile_sql(77)} AS p77
FROM calendar JOIN {VALID_SAMPLES} ON sample_date BETWEEN day - 27 AND day
GROUP BY day, origin, device, metric
"""

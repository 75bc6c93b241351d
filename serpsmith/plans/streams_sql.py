"""DuckDB SQL for the final state of the streaming tables, using the default settings."""

from serpsmith.plans.search_sql import (
    CTR_SQL,
    WEIGHTED_POSITION_SQL,
    SEARCH_FACT_LOAD_SQL,
    SUM_METRICS_SQL,
)
from serpsmith.plans.traffic_sql import EVENT_DATE, USUAL_MARKETS, build_session_ctes

ON_TIME_CONDITION = "received_at <= event_ts + INTERVAL 72 HOUR"
ON_TIME_EVENTS = f"(SELECT DISTINCT * FROM web_events WHERE {ON_TIME_CONDITION})"

STREAM_SESSIONS_SQL = f"""{build_session_ctes(ON_TIME_CONDITION)}
SELECT user_id, session_start, session_end, event_count, page_views, engaged FROM sessions
"""

STREAM_DAILY_FUNNEL_SQL = f"""
SELECT {EVENT_DATE} AS event_date, coalesce(device, '(not set)') AS device,
       count(*) FILTER (event_name = 'view_item') AS item_views,
       count(*) FILTER (event_name = 'add_to_cart') AS cart_additions,
       count(*) FILTER (event_name = 'begin_checkout') AS checkouts,
       count(*) FILTER (event_name = 'purchase') AS purchases,
       CAST(coalesce(sum(revenue) FILTER (event_name = 'purchase'), 0) AS DECIMAL(28, 2)) AS revenue
FROM {ON_TIME_EVENTS} GROUP BY 1, 2 HAVING item_views + cart_additions + checkouts + purchases > 0
"""

STREAM_BOT_ALERTS_SQL = f"""
SELECT date_trunc('hour', event_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS first_visits,
       count(*) FILTER (traffic_source = '(direct)' AND device = 'desktop' AND browser = 'Chrome'
                        AND country NOT IN {USUAL_MARKETS}) AS suspect_visits,
       suspect_visits / first_visits AS suspect_share
FROM {ON_TIME_EVENTS} WHERE event_name = 'first_visit'
GROUP BY 1 HAVING suspect_visits >= 5 AND suspect_share > 0.5
"""

STREAM_SEARCH_TOTALS_SQL = f"""
SELECT search_date, segment, count(*) AS fact_count, {SUM_METRICS_SQL}, {CTR_SQL} AS ctr, {WEIGHTED_POSITION_SQL} AS avg_position
FROM ({SEARCH_FACT_LOAD_SQL}) GROUP BY search_date, segment
"""

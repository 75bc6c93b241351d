"""DuckDB SQL equivalents of the traffic reports, computed at event level using the default settings."""

USUAL_MARKETS = """('ES', 'US', 'AR', 'BO', 'BR', 'CL', 'CO', 'CR', 'CU', 'DO', 'EC', 'GT', 'HN', 'MX', 'NI',
                    'PA', 'PE', 'PR', 'PY', 'SV', 'UY', 'VE')"""
EVENT_DATE = "CAST(event_ts AT TIME ZONE 'UTC' AS DATE)"
FEBRUARY = "session_date BETWEEN '2026-02-01' AND '2026-02-28'"
PERIODS = """(VALUES ('current', DATE '2026-05-04', DATE '2026-05-31'),
                     ('previous', DATE '2026-04-06', DATE '2026-05-03')) AS periods(period, opens, closes)"""
COMMERCE = """
    CAST(coalesce(sum(revenue) FILTER (event_name = 'purchase'), 0) AS DECIMAL(28, 2)) AS revenue,
    CAST(coalesce(sum(quantity) FILTER (event_name = 'purchase'), 0) AS BIGINT) AS units_purchased,
    count(*) FILTER (event_name = 'view_item') AS item_views,
    count(*) FILTER (event_name = 'add_to_cart') AS cart_additions,
    cart_additions / nullif(item_views, 0) AS cart_per_view,
    units_purchased / nullif(cart_additions, 0) AS purchase_per_cart,
    units_purchased / nullif(item_views, 0) AS purchase_per_view"""
ENGAGEMENT = """
    count(*) FILTER (engaged) AS engaged_sessions,
    avg(CAST(engaged AS INT)) AS engagement_rate,
    1 - engagement_rate AS bounce_rate,
    avg(event_count) AS events_per_session,
    avg(duration_s) AS mean_duration_s"""


def build_session_ctes(condition: str = "true") -> str:
    """Build the ``sessions`` CTE, plus ``shop_sessions`` and ``shop_events``, which exclude blog sessions."""
    landing_columns_sql = ", ".join(
        f"coalesce(first({column} ORDER BY place), '(not set)') AS {column}"
        for column in (
            "landing_page",
            "device",
            "traffic_source",
            "browser",
            "country",
            "city",
        )
    )
    return f"""
    WITH once AS (
        SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL AND event_name <> '' AND {condition}),
    ordered AS (
        SELECT *, page_url AS landing_page, {EVENT_DATE} AS event_date, row_number() OVER timeline AS place,
               epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER timeline > 1800000000 AS after_pause
        FROM once WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts, event_id)),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY place) AS session_no,
               min(place) FILTER (event_name = 'first_visit') OVER (PARTITION BY user_id) AS first_visit
        FROM ordered),
    grouped AS (
        SELECT user_id, session_no, min(event_ts) AS session_start, max(event_ts) AS session_end,
               min(event_date) AS session_date,
               (epoch_us(session_end) - epoch_us(session_start)) / 1000000 AS duration_s,
               count(*) AS event_count, count(*) FILTER (event_name = 'page_view') AS page_views,
               coalesce(bool_or(place = first_visit), false) AS is_new,
               bool_or(event_name = 'purchase') AS converted,
               duration_s > 10 OR page_views >= 2 OR converted AS engaged,
               {landing_columns_sql},
               bool_and(event_name = 'first_visit') AS only_first_visit,
               coalesce(sum(revenue) FILTER (event_name = 'purchase'), 0) AS takings
        FROM numbered GROUP BY user_id, session_no),
    sessions AS (SELECT *, if(contains(landing_page, '/blog/'), 'Blog', 'Ecommerce') AS segment FROM grouped),
    shop_sessions AS (SELECT * FROM sessions WHERE segment = 'Ecommerce'),
    shop_events AS (
        SELECT shop_sessions.*, place, event_date, event_name, quantity, revenue
        FROM numbered JOIN shop_sessions USING (user_id, session_no))"""


def build_period_comparison_sql(period_metrics_sql: str) -> str:
    return f"""
    SELECT metric, max(amount) FILTER (period = 'current') AS current_value,
           max(amount) FILTER (period = 'previous') AS previous_value,
           (current_value - previous_value) / nullif(previous_value, 0) AS relative_change
    FROM (SELECT period, CAST(COLUMNS(* EXCLUDE period) AS DOUBLE) FROM ({period_metrics_sql}))
    UNPIVOT INCLUDE NULLS (amount FOR metric IN (COLUMNS(* EXCLUDE period)))
    GROUP BY metric"""


SESSIONS = build_session_ctes()

WEB_EVENT_LOAD_SQL = f"""
SELECT {EVENT_DATE} AS event_date,
       CASE WHEN user_id IS NULL THEN 'no_user' WHEN event_name <> '' THEN 'loaded' ELSE 'no_name'
       END AS verdict,
       count(DISTINCT event_id) AS event_count,
       count(*) - event_count AS repeat_count,
       count(DISTINCT event_id) FILTER (received_at > event_ts + INTERVAL 24 HOUR) AS late_count
FROM web_events GROUP BY 1, 2
"""

WEB_SESSIONS_SQL = (
    f"{SESSIONS} SELECT * EXCLUDE (session_no, only_first_visit, takings) FROM sessions"
)

OVERVIEW_REPORT_SQL = SESSIONS + build_period_comparison_sql(f"""
SELECT period, count(DISTINCT user_id) AS total_users, count(*) FILTER (is_new) AS new_users,
       count(user_id) AS sessions, count(user_id) / nullif(total_users, 0) AS sessions_per_user, {ENGAGEMENT}
FROM {PERIODS} LEFT JOIN shop_sessions ON session_date BETWEEN opens AND closes GROUP BY period
""")

CONVERSION_REPORT_SQL = SESSIONS + build_period_comparison_sql(f"""
SELECT period, {COMMERCE}
FROM {PERIODS} LEFT JOIN shop_events ON event_date BETWEEN opens AND closes GROUP BY period
""")

FUNNEL_STEPS_SQL = f"""{SESSIONS},
steps AS (
    SELECT step_no, step.event_name, base_no, count(place) AS event_count
    FROM (VALUES (1, 'view_item', NULL), (2, 'add_to_cart', 1), (3, 'begin_checkout', 2), (4, 'purchase', 3),
                 (5, 'remove_from_cart', 2)) AS step(step_no, event_name, base_no)
    LEFT JOIN shop_events ON shop_events.event_name = step.event_name
                         AND event_date BETWEEN '2026-05-04' AND '2026-05-31'
    GROUP BY ALL)
SELECT step.step_no, step.event_name, step.event_count,
       step.event_count / nullif(base.event_count, 0) AS step_rate
FROM steps AS step LEFT JOIN steps AS base ON base.step_no = step.base_no
"""

AUDIENCE_KPIS_SQL = f"""{SESSIONS}
SELECT month_start, coalesce(months.device, '(all)') AS device, count(DISTINCT user_id) AS total_users,
       count(*) FILTER (is_new) AS new_users, count(*) AS session_count,
       session_count / total_users AS sessions_per_user
FROM (SELECT *, CAST(date_trunc('month', session_date) AS DATE) AS month_start FROM shop_sessions) AS months
WHERE NOT {FEBRUARY}
GROUP BY month_start, ROLLUP (months.device)
"""

ENGAGEMENT_KPIS_SQL = f"""{SESSIONS}
SELECT segment, traffic_source, device, count(*) AS session_count, {ENGAGEMENT}
FROM sessions WHERE NOT {FEBRUARY} GROUP BY segment, traffic_source, device
"""

ECOMMERCE_KPIS_SQL = f"""{SESSIONS}
SELECT event_date, traffic_source, {COMMERCE} FROM shop_events GROUP BY event_date, traffic_source
"""

TRAFFIC_BREAKDOWN_SQL = f"""{SESSIONS}
SELECT dimension, dimension_value, count(DISTINCT (user_id, session_no)) AS session_count,
       count(DISTINCT (user_id, session_no)) FILTER (is_new) AS new_users, count(*) AS event_count
FROM shop_events
UNPIVOT (dimension_value FOR dimension IN (device, traffic_source, browser, city, landing_page, event_name))
WHERE session_date BETWEEN '2026-05-04' AND '2026-05-31'
GROUP BY dimension, dimension_value
"""

CHECKOUT_ABANDONMENT_SQL = f"""{SESSIONS},
journeys AS (
    SELECT device, is_new,
           string_agg(CASE event_name WHEN 'view_item' THEN 'v' WHEN 'add_to_cart' THEN 'a'
                                      WHEN 'begin_checkout' THEN 'c' WHEN 'purchase' THEN 'p'
                                      WHEN 'remove_from_cart' THEN 'r' ELSE '.' END,
                      '' ORDER BY place) AS steps
    FROM shop_events GROUP BY user_id, session_no, device, is_new)
SELECT device, is_new, count(*) AS session_count,
       count(*) FILTER (steps LIKE '%v%') AS viewed,
       count(*) FILTER (steps LIKE '%v%a%') AS carted,
       count(*) FILTER (steps LIKE '%v%a%c%') AS checked_out,
       count(*) FILTER (steps LIKE '%v%a%c%p%') AS purchased,
       count(*) FILTER (steps LIKE '%v%a%' AND steps NOT LIKE '%p%' AND steps LIKE '%r%') AS abandoned_active,
       count(*) FILTER (steps LIKE '%v%a%' AND NOT regexp_matches(steps, '[pr]')) AS abandoned_passive
FROM journeys GROUP BY device, is_new
"""

TRAFFIC_ANOMALY_PROFILE_SQL = f"""{SESSIONS},
compared AS (
    SELECT *, session_date BETWEEN '2026-02-11' AND '2026-02-20' AS spike
    FROM shop_sessions WHERE spike OR NOT {FEBRUARY})
SELECT dimension, dimension_value,
       count(*) FILTER (spike) AS spike_sessions, count(*) FILTER (NOT spike) AS baseline_sessions,
       spike_sessions / (SELECT nullif(count(*), 0) FROM compared WHERE spike) AS spike_share,
       baseline_sessions / (SELECT nullif(count(*), 0) FROM compared WHERE NOT spike) AS baseline_share,
       avg(duration_s) FILTER (spike) AS spike_mean_duration_s,
       count(*) FILTER (spike AND converted) AS spike_converted
FROM compared
UNPIVOT (dimension_value FOR dimension IN (landing_page, traffic_source, device, browser, country, city))
GROUP BY dimension, dimension_value
"""

BOT_SESSION_FLAGS_SQL = f"""{SESSIONS}
SELECT user_id, session_start, traffic_source = '(direct)' AS is_direct, device = 'desktop' AS is_desktop,
       browser = 'Chrome' AS is_profile_browser,
       country <> '(not set)' AND country NOT IN {USUAL_MARKETS} AS unusual_country,
       duration_s <= 1 AS near_zero_duration, only_first_visit,
       is_direct AND is_desktop AND is_profile_browser AND unusual_country AND near_zero_duration
           AND only_first_visit AS is_bot
FROM sessions
"""

TRAFFIC_SPIKE_EPISODES_SQL = f"""{SESSIONS},
calendar AS (
    SELECT CAST(unnest(generate_series(min(session_date), max(session_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM shop_sessions),
days AS (
    SELECT day, count(*) FILTER (is_new) AS newcomers, coalesce(sum(takings), 0) AS takings
    FROM calendar LEFT JOIN shop_sessions ON session_date = day GROUP BY day),
judged AS (
    SELECT *, (SELECT count(*) = 28 AND today.newcomers > 3 * greatest(median(past.newcomers), 1)
               FROM days AS past WHERE past.day BETWEEN today.day - 28 AND today.day - 1) AS spike
    FROM days AS today),
episodes AS (
    SELECT min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INT) AS day_count,
           CAST(sum(newcomers) AS BIGINT) AS new_users, CAST(sum(takings) AS DECIMAL(28, 2)) AS revenue,
           first(day ORDER BY newcomers DESC, day) AS peak_date
    FROM (SELECT *, count(*) FILTER (NOT spike) OVER (ORDER BY day) AS calm_days FROM judged)
    WHERE spike GROUP BY calm_days)
SELECT *, revenue / day_count / (SELECT nullif(avg(takings), 0) FROM days
                                 WHERE day BETWEEN start_date - 28 AND start_date - 1) AS revenue_ratio
FROM episodes
"""

# The exact counts that rolling_users_approx estimates.
ROLLING_USERS_EXACT_SQL = f"""{SESSIONS},
calendar AS (
    SELECT CAST(unnest(generate_series(min(session_date), max(session_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM shop_sessions)
SELECT day AS end_date, coalesce(shop_sessions.device, '(all)') AS device, count(*) AS session_count,
       count(DISTINCT user_id) AS users
FROM calendar JOIN shop_sessions ON session_date BETWEEN day - 27 AND day
GROUP BY day, ROLLUP (shop_sessions.device)
"""

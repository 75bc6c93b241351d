"""DuckDB SQL equivalent of redirect resolution, the page audit that needs no HTML parsing."""

REDIRECT_RESOLUTION_SQL = """
WITH RECURSIVE answers AS (
    SELECT DISTINCT ON (url) url, http_status, redirect_url
    FROM site_pages ORDER BY fetched_at DESC, fetch_id DESC),
redirects AS (SELECT * FROM answers WHERE http_status BETWEEN 300 AND 399 AND redirect_url IS NOT NULL),
walks AS (
    SELECT url, redirect_url AS address, [url] AS passed FROM redirects
    UNION ALL
    SELECT walks.url, redirect_url, list_append(passed, address)
    FROM walks JOIN redirects ON redirects.url = address
    WHERE NOT list_contains(passed, address)),
arrivals AS (SELECT * FROM walks WHERE address NOT IN (SELECT url FROM redirects))
SELECT redirects.url, address AS final_url, CAST(len(passed) AS INT) AS hop_count,
       CASE WHEN address IS NULL THEN 'loop' WHEN answers.url IS NULL THEN 'not_crawled'
            WHEN answers.http_status = 200 THEN 'ok' ELSE 'error' END AS outcome
FROM redirects LEFT JOIN arrivals ON arrivals.url = redirects.url LEFT JOIN answers ON answers.url = address
"""

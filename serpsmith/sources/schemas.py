"""Explicit schemas for the input tables. Schema inference is never used."""

TABLE_SCHEMAS = {
    # Rows from the crawler's issue exports.
    "crawl_issues": """
        export_name string, line_no bigint, address string, title string,
        meta_description string, indexability string""",
    # Saved navigation HTML per shop section and language.
    "nav_menus": "menu_id bigint, lang string, html string",
    # Working table of the metadata job: one row per URL with an issue, ordered by seq.
    "master_urls": """
        seq bigint, url string, lang string, url_type string, issue string, title string,
        meta_description string, category_label string, new_title string, new_meta string,
        title_action string, meta_action string, status string""",
    # CMS XML per resource, with the HTTP status codes of its GET and PUT requests.
    "cms_resources": """
        resource_id bigint, resource_type string, slug string, get_status int, body string,
        put_status int""",
    # Raw language model responses.
    "model_replies": """
        reply_id bigint, task string, url string, attempt int, reply_text string,
        error_text string""",
    # One row per crawler fetch, with the response HTML.
    "site_pages": """
        fetch_id bigint, url string, fetched_at timestamp, http_status int, redirect_url string,
        html string""",
    # Analytics events. Rows with the same event_id are duplicates.
    "web_events": """
        event_id bigint, event_ts timestamp, received_at timestamp, user_id bigint,
        event_name string, page_url string, device string, traffic_source string, browser string,
        country string, city string, quantity int, revenue decimal(18,2)""",
    # Daily search engine report. Later exports supersede earlier ones.
    "search_daily": """
        row_id bigint, search_date date, url string, search_query string, search_type string,
        url_clicks bigint, impressions bigint, avg_position double, exported_at timestamp""",
    # URLs and queries tracked by the dashboard.
    "watchlist": "kind string, watched string",
    # Real-user Web Vitals measurements. Rows with the same sample_id are duplicates.
    "vitals_samples": """
        sample_id bigint, sampled_at timestamp, origin string, url string, device string,
        metric string, reading double""",
    # Synthetic performance tests. Failed runs have no timings.
    "lab_runs": """
        run_id bigint, run_at timestamp, origin string, url string, page_type string,
        device string, score int,
        timings struct<fcp: double, lcp: double, tbt: double, cls: double, speed_index: double,
                       tti: double, ttfb: double>,
        transfers array<struct<asset_url: string, mime: string, size_bytes: bigint,
                               cache_control: string, blocking_ms: bigint>>""",
    # Customer product ratings.
    "product_reviews": """
        review_id bigint, product_id bigint, rating int, posted_at timestamp, review_text string""",
}

# Text columns of the master table, in the order shown to editors.
MASTER_TEXT_COLUMNS = (
    "url",
    "lang",
    "url_type",
    "issue",
    "title",
    "meta_description",
    "category_label",
    "new_title",
    "new_meta",
    "title_action",
    "meta_action",
    "status",
)
MASTER_COLUMNS = ("seq", *MASTER_TEXT_COLUMNS)

# Placeholder value for a grouping column in rollup rows that aggregate over it.
ALL_LABEL = "(all)"

# Maps each crawler export to the issue it reports, in read order.
EXPORT_ISSUES = {
    "page_titles_missing": "missing_title",
    "page_titles_below_30_characters": "title_too_short",
    "page_titles_over_60_characters": "title_too_long",
    "meta_description_missing": "missing_meta",
    "meta_description_below_70_characters": "meta_too_short",
    "meta_description_over_155_characters": "meta_too_long",
}

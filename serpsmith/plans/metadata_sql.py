"""DuckDB SQL equivalents of the metadata stages that need no HTML or XML parsing, using the default settings."""

SHORT_SUFFIX = "' - Example Book House'"
LONG_SUFFIX_ES = "' - Example Book House, Librería de Ocasión en Tarragona'"
LONG_SUFFIX_CA = "' - Example Book House, Llibreria de Vell de la Garrotxa'"
LONG_SUFFIX = f"(CASE lang WHEN 'es' THEN {LONG_SUFFIX_ES} WHEN 'ca' THEN {LONG_SUFFIX_CA} ELSE {SHORT_SUFFIX} END)"
PLACE_TITLE = "('Literatura de ' || category_label)"


def strip_whitespace(text: str) -> str:
    whitespace_pattern = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return f"regexp_replace({text}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def url_key(url: str) -> str:
    absolute_url = (
        f"regexp_replace({strip_whitespace(url)}, '^/', 'https://shop.example/')"
    )
    return f"rtrim(split_part({absolute_url}, '?', 1), '/')"


def has_issue(code: str) -> str:
    return f"list_contains([{strip_whitespace('code')} FOR code IN string_split(issue, ',')], '{code}')"


def longest_prefix(text: str, max_length: str) -> str:
    segments = f"string_split({text}, ' - ')"
    prefixes = f"[array_to_string({segments}[1:n], ' - ') FOR n IN generate_series(1, len({segments}))]"
    return f"[head FOR head IN {prefixes} IF length(head) <= {max_length}][-1]"


def strip_brand_suffix(title: str) -> str:
    when_clauses = " ".join(
        f"WHEN ends_with({title}, {suffix}) THEN left({title}, length({title}) - length({suffix}))"
        for suffix in (LONG_SUFFIX_ES, LONG_SUFFIX_CA, SHORT_SUFFIX)
    )
    return f"(CASE {when_clauses} ELSE {title} END)"


def fit_title_length(base: str) -> str:
    return f"""(CASE WHEN length({base} || {SHORT_SUFFIX}) BETWEEN 30 AND 60 THEN {base} || {SHORT_SUFFIX}
                     WHEN length({base} || {SHORT_SUFFIX}) < 30 THEN left({base} || {LONG_SUFFIX}, 60)
                     ELSE {base} END)"""


def label_description(label: str) -> str:
    base = f"""if(lang = 'ca', 'Consulta els bons llibres de ' || {label} || ' amb entrega a domicili',
                  'Descubre nuestros ejemplares de ' || {label} || ' con entrega en tu casa')"""
    candidates = (
        f"[{base} || {LONG_SUFFIX}, {base} || {SHORT_SUFFIX}, left({base}, 155)]"
    )
    return f"[text FOR text IN {candidates} IF length(text) <= 155][1]"


ISSUE_ROWS_SQL = """
SELECT coalesce(address, '') AS url, issue
FROM crawl_issues
JOIN (VALUES ('page_titles_missing', 'missing_title'),
             ('page_titles_below_30_characters', 'title_too_short'),
             ('page_titles_over_60_characters', 'title_too_long'),
             ('meta_description_missing', 'missing_meta'),
             ('meta_description_below_70_characters', 'meta_too_short'),
             ('meta_description_over_155_characters', 'meta_too_long')
     ) AS exports(export_name, issue) USING (export_name)
"""

URL_CLASSIFICATION_SQL = f"""
WITH addresses AS (SELECT DISTINCT coalesce(address, '') AS url FROM crawl_issues),
paths AS (
    SELECT url,
           regexp_replace(split_part(split_part(ltrim(url), '#', 1), '?', 1),
                          '^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/]*)?', '') AS with_parameters,
           rtrim(regexp_replace(with_parameters, ';[^/]*$', ''), '/') AS path,
           string_split(path, '/')[-1] AS slug,
           regexp_extract(slug, '^([0-9]+)-', 1) AS digits
    FROM addresses)
SELECT url,
       CASE WHEN contains(path, '/geo/') THEN 'geo'
            WHEN digits <> '' AND ends_with(slug, '.html') THEN 'product'
            WHEN digits <> '' THEN 'category' ELSE 'cms' END AS url_type,
       coalesce([part FOR part IN string_split(path, '/') IF part IN ('es', 'ca')][1], 'es') AS lang,
       slug,
       try_cast(CASE url_type WHEN 'geo' THEN NULL
                              WHEN 'cms' THEN regexp_extract(path, '/content/([0-9]+)', 1)
                              ELSE digits END AS BIGINT) AS resource_id,
       {url_key("url")} AS url_key
FROM paths
"""

CRAWL_ISSUE_SUMMARY_SQL = f"""
SELECT coalesce(url_type, '(all)') AS url_type, coalesce(issue, '(all)') AS issue,
       count(DISTINCT url) AS url_count
FROM ({ISSUE_ROWS_SQL}) AS lines JOIN ({URL_CLASSIFICATION_SQL}) AS classes USING (url)
GROUP BY CUBE (classes.url_type, lines.issue)
"""

URL_PATTERN_PURGE_SQL = """
WITH files AS (
    SELECT 'crawl_issues' AS source_table, export_name AS file_name, count(*) AS rows_before,
           count(*) FILTER (contains(address, '/blog/')) AS rows_removed
    FROM crawl_issues GROUP BY export_name
    UNION ALL
    SELECT 'master_urls', 'master_urls', count(*), count(*) FILTER (contains(url, '/blog/'))
    FROM master_urls)
SELECT *, rows_before - rows_removed AS rows_kept FROM files
"""

TITLE_LENGTH_REPAIR_SQL = f"""
WITH bases AS (
    SELECT *, {strip_brand_suffix("title")} AS bare, {strip_whitespace("title")} AS tidy FROM master_urls),
heads AS (SELECT *, {longest_prefix("bare", "60")} AS kept_head FROM bases),
decided AS (
    SELECT *,
           CASE WHEN status NOT IN ('pending', 'title_fetch_404') OR url_type = 'category'
                     OR title_action <> ''
                     OR NOT ({has_issue("missing_title")} OR {has_issue("title_too_short")}
                             OR {has_issue("title_too_long")}) THEN NULL
                WHEN url_type = 'product' AND {has_issue("title_too_long")}
                    THEN if(kept_head IS NULL, 'needs_ai', 'trimmed')
                WHEN url_type = 'product' AND {has_issue("title_too_short")} AND tidy <> '' THEN 'extended'
                WHEN url_type = 'geo' AND category_label <> '' THEN 'rebuilt'
                ELSE 'manual_review' END AS decision,
           CASE decision WHEN 'trimmed' THEN kept_head WHEN 'extended' THEN {strip_brand_suffix("tidy")}
                         WHEN 'rebuilt' THEN left({PLACE_TITLE}, 60) END AS base
    FROM heads)
SELECT url, if(decision IS NULL, new_title, coalesce({fit_title_length("base")}, '')) AS new_title,
       coalesce(decision, title_action) AS title_action
FROM decided
"""

DESCRIPTION_LENGTH_REPAIR_SQL = f"""
WITH decided AS (
    SELECT *, {longest_prefix("meta_description", "155")} AS kept_head,
           CASE WHEN status NOT IN ('pending', 'title_fetch_404') OR url_type = 'category'
                     OR meta_action <> '' THEN NULL
                WHEN {has_issue("meta_too_long")} THEN if(kept_head <> '', 'trimmed', 'truncated')
                WHEN NOT {has_issue("meta_too_short")} THEN NULL
                WHEN url_type = 'product' THEN 'extended'
                WHEN url_type = 'geo' AND category_label <> '' THEN 'rebuilt'
                ELSE 'manual_review' END AS decision
    FROM master_urls)
SELECT url,
       CASE decision
            WHEN 'trimmed' THEN kept_head
            WHEN 'truncated' THEN left(meta_description, 152) || '...'
            WHEN 'extended' THEN if(length(meta_description || {LONG_SUFFIX}) <= 155, meta_description || {LONG_SUFFIX},
                                    left(meta_description || {SHORT_SUFFIX}, 155))
            WHEN 'rebuilt' THEN {label_description(PLACE_TITLE)}
            WHEN 'manual_review' THEN ''
            ELSE new_meta END AS new_meta,
       coalesce(decision, meta_action) AS meta_action
FROM decided
"""

MISSING_DESCRIPTION_FILL_SQL = f"""
WITH named AS (
    SELECT *, if(title = '', new_title, title) AS heading,
           contains(issue, 'missing_meta') AND meta_action = '' AND url_type <> 'category' AS selected
    FROM master_urls),
made AS (
    SELECT *,
           CASE WHEN NOT selected THEN NULL
                WHEN url_type = 'product' AND heading <> '' THEN coalesce(
                    nullif({longest_prefix("heading", f"155 - length({LONG_SUFFIX})")}, '') || {LONG_SUFFIX},
                    nullif({longest_prefix("heading", f"155 - length({SHORT_SUFFIX})")}, '') || {SHORT_SUFFIX},
                    left(heading, 152) || '...')
                WHEN url_type = 'geo' AND category_label <> '' THEN {label_description(PLACE_TITLE)}
           END AS description
    FROM named)
SELECT url, coalesce(description, new_meta) AS new_meta,
       CASE WHEN description IS NOT NULL THEN 'generated' WHEN selected THEN 'manual_review'
            ELSE meta_action END AS meta_action
FROM made
"""

REPLY_PARSING_SQL = rf"""
WITH cleaned AS (
    SELECT *, {strip_whitespace("reply_text")} AS tidy,
           regexp_replace(tidy, '"(\\.|[^"\\])*"', '""', 'g') AS skeleton,
           if(json_valid(tidy) AND NOT regexp_matches(skeleton, '(?i),\s*[}}\]]|nan|inf'), tidy, NULL) AS doc
    FROM model_replies WHERE task IN ('title', 'pair')),
parsed AS (
    SELECT *,
           task = 'pair' AND json_type(doc) = 'OBJECT'
               AND coalesce(json_type(doc, '$.meta_title'), 'VARCHAR') = 'VARCHAR'
               AND coalesce(json_type(doc, '$.meta_description'), 'VARCHAR') = 'VARCHAR' AS is_pair,
           CASE WHEN task = 'title' THEN trim(trim(tidy, '"'), '''')
                WHEN is_pair THEN coalesce({strip_whitespace("(doc ->> 'meta_title')")}, '') END AS parsed_title,
           CASE WHEN is_pair THEN coalesce({strip_whitespace("(doc ->> 'meta_description')")}, '') END AS parsed_meta
    FROM cleaned)
SELECT reply_id, task,
       CASE WHEN reply_text IS NULL THEN 'error' WHEN parsed_title IS NULL THEN 'malformed'
            WHEN length(parsed_title) NOT BETWEEN 30 AND 60 OR length(parsed_meta) NOT BETWEEN 70 AND 155
                THEN 'out_of_range'
            ELSE 'valid' END AS verdict,
       parsed_title, parsed_meta
FROM parsed
"""

FIRST_VALID_REPLIES_SQL = f"""
SELECT * FROM (
    SELECT * FROM model_replies JOIN ({REPLY_PARSING_SQL}) USING (reply_id, task)
    WHERE attempt IN (1, 2)
    QUALIFY reply_id = min(reply_id) OVER (PARTITION BY task, url, attempt))
WHERE verdict = 'valid'
QUALIFY attempt = min(attempt) OVER (PARTITION BY task, url)
"""

GENERATED_TITLES_SQL = f"""
SELECT page.url, coalesce(parsed_title, new_title) AS new_title,
       CASE WHEN attempt IS NOT NULL THEN 'ai_generated' WHEN title_action = 'needs_ai' THEN 'ai_failed'
            ELSE title_action END AS title_action,
       attempt AS attempt_used
FROM master_urls AS page
LEFT JOIN ({FIRST_VALID_REPLIES_SQL}) AS reply
    ON reply.url = page.url AND task = 'title' AND title_action = 'needs_ai'
"""

GENERATED_CATEGORY_METADATA_SQL = f"""
WITH pages AS (SELECT *, url_type = 'category' AND category_label <> '' AS selected FROM master_urls)
SELECT page.url,
       if(selected, coalesce(parsed_title, {fit_title_length("left(category_label, 60)")}), new_title) AS new_title,
       if(selected, coalesce(parsed_meta, {label_description("category_label")}), new_meta) AS new_meta,
       if(selected, if(attempt IS NULL, 'ai_seo_fallback', 'ai_seo'), title_action) AS title_action,
       if(selected, if(attempt IS NULL, 'ai_seo_fallback', 'ai_seo'), meta_action) AS meta_action,
       attempt AS attempt_used
FROM pages AS page
LEFT JOIN ({FIRST_VALID_REPLIES_SQL}) AS reply ON reply.url = page.url AND task = 'pair' AND selected
"""

METADATA_VALIDATION_SQL = """
WITH noted AS (
    SELECT url, url_type, length(new_title) AS title_size, length(new_meta) AS meta_size, concat_ws('; ',
        if(title_size BETWEEN 1 AND 29, 'title too short (' || title_size || 'c)', NULL),
        if(title_size > 60, 'title too long (' || title_size || 'c)', NULL),
        if(title_action = 'ai_failed', 'AI title generation failed — manual fix needed', NULL),
        if(title_size = 0 AND title_action NOT IN ('', 'manual_review', 'ai_failed'),
           'title_action set but new_title is empty', NULL),
        if(meta_size BETWEEN 1 AND 69, 'meta too short (' || meta_size || 'c)', NULL),
        if(meta_size > 155, 'meta too long (' || meta_size || 'c)', NULL),
        if(meta_size = 0 AND meta_action NOT IN ('', 'manual_review'),
           'meta_action set but new_meta is empty', NULL),
        if(url_type IN ('category', 'geo') AND category_label = '',
           'category_label missing for category/geo page', NULL)) AS validation_notes
    FROM master_urls WHERE new_title || new_meta <> '')
SELECT url, url_type, validation_notes = '' AS validation_ok, validation_notes FROM noted
"""

VALIDATED_MASTER_SQL = (
    f"master_urls JOIN ({METADATA_VALIDATION_SQL}) USING (url, url_type)"
)

VALIDATION_SUMMARY_SQL = f"""
SELECT field_name, action, count(*) AS row_count, count(*) FILTER (validation_ok) AS passed_count,
       count(*) FILTER (NOT validation_ok) AS failed_count
FROM (SELECT * FROM {VALIDATED_MASTER_SQL}) UNPIVOT (action FOR field_name IN (title_action, meta_action))
GROUP BY field_name, action
"""

REVIEW_SAMPLE_SQL = f"""
SELECT master_urls.*, validation_notes, validation_ok FROM {VALIDATED_MASTER_SQL} ORDER BY seq LIMIT 50
"""

MASTER_CSV_ROUND_TRIP_SQL = (
    "SELECT * REPLACE (row_number() OVER (ORDER BY seq) AS seq) FROM master_urls"
)

DUPLICATE_PROPOSALS_SQL = """
SELECT field_name, url, shared_text, count(*) OVER sharers AS page_count, min(url) OVER sharers AS first_url
FROM master_urls UNPIVOT (shared_text FOR field_name IN (new_title AS title, new_meta AS meta_description))
WHERE shared_text <> ''
WINDOW sharers AS (PARTITION BY field_name, shared_text)
QUALIFY page_count > 1
"""

STAGE_WORKLIST_SQL = f"""
WITH conditions AS (
    SELECT seq, url, url_type, issue,
           status IN ('pending', 'title_fetch_404') AND url_type <> 'category' AS repairable,
           status = 'pending' AND url_type = 'product' AND title = '' AS backfill,
           repairable AND title_action = '' AND ({has_issue("missing_title")}
               OR {has_issue("title_too_short")} OR {has_issue("title_too_long")}) AS title_repair,
           repairable AND meta_action = ''
               AND ({has_issue("meta_too_short")} OR {has_issue("meta_too_long")}) AS description_repair,
           title_action = 'needs_ai' AS title_generation,
           contains(issue, 'missing_meta') AND meta_action = '' AND url_type <> 'category' AS description_fill,
           url_type = 'category' AND category_label <> '' AS category_generation,
           new_title || new_meta <> '' AS validation,
           validation AND status = 'pending' AS publish
    FROM master_urls)
SELECT stage, seq, url, url_type, issue
FROM conditions UNPIVOT (met FOR stage IN (COLUMNS(* EXCLUDE (seq, url, url_type, issue, repairable))))
WHERE met
"""

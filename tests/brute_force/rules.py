"""Reference implementation of the metadata generation and validation stages, one master row at a time."""

from __future__ import annotations

import json

from tests.helpers import LONG_SUFFIXES, SHORT_SUFFIX

TITLE_ISSUE_CODES = {"missing_title", "title_too_short", "title_too_long"}
DESCRIPTION_TEMPLATES = {
    "es": "Descubre nuestros ejemplares de {} con entrega en tu casa",
    "ca": "Consulta els bons llibres de {} amb entrega a domicili",
}


def parse_issue_codes(row: dict) -> set[str]:
    return {code.strip() for code in row["issue"].split(",")}


def get_segment_prefixes(text: str) -> list[str]:
    """Return every prefix that ends on a segment boundary, longest first."""
    segments = text.split(" - ")
    return [" - ".join(segments[:count]) for count in range(len(segments), 0, -1)]


def get_brand_suffixes(row: dict) -> list[str]:
    return [LONG_SUFFIXES.get(row["lang"], SHORT_SUFFIX), SHORT_SUFFIX]


def first_within_limit(limit: int, *texts: str) -> str | None:
    return next((text for text in texts if len(text) <= limit), None)


def add_brand_suffix(base: str, row: dict) -> str:
    suffix_by_length = [get_brand_suffixes(row)[0]] * 9 + [SHORT_SUFFIX] * 31
    return (
        (base + suffix_by_length[len(base)])[:60]
        if len(base) < len(suffix_by_length)
        else base
    )


def render_template(label: str, row: dict) -> tuple[str, str]:
    sentence = DESCRIPTION_TEMPLATES.get(
        row["lang"], DESCRIPTION_TEMPLATES["es"]
    ).format(label)
    return add_brand_suffix(label[:60], row), first_within_limit(
        155, *(sentence + suffix for suffix in get_brand_suffixes(row)), sentence[:155]
    )


def build_geo_metadata(row: dict) -> tuple[str, str] | None:
    is_labelled_geo_page = row["url_type"] == "geo" and row["category_label"]
    return (
        render_template(f"Literatura de {row['category_label']}", row)
        if is_labelled_geo_page
        else None
    )


def is_eligible(row: dict, action_column: str) -> bool:
    return (
        row["status"] in ("pending", "title_fetch_404")
        and row["url_type"] != "category"
        and not row[action_column]
    )


def apply_first_match(
    row: dict, field: str, *cases: tuple[object, str, str | None]
) -> dict:
    """Return the row updated with the action and text of the first matching case."""
    _, action, text = next(case for case in cases if case[0])
    return row | {f"{field}_action": action, f"new_{field}": text}


def repaired_title(row: dict) -> dict:
    def strip_brand_suffix(title: str) -> str:
        return min(
            (
                title.removesuffix(suffix)
                for suffix in (*LONG_SUFFIXES.values(), SHORT_SUFFIX)
            ),
            key=len,
        )

    if not (
        is_eligible(row, "title_action") and parse_issue_codes(row) & TITLE_ISSUE_CODES
    ):
        return row
    product_issues = parse_issue_codes(row) if row["url_type"] == "product" else set()
    prefix = first_within_limit(
        60, *get_segment_prefixes(strip_brand_suffix(row["title"]))
    )
    stripped_title = row["title"].strip()
    geo_metadata = build_geo_metadata(row)
    return apply_first_match(
        row,
        "title",
        ("title_too_long" in product_issues and prefix is None, "needs_ai", ""),
        (
            "title_too_long" in product_issues,
            "trimmed",
            add_brand_suffix(prefix or "", row),
        ),
        (
            "title_too_short" in product_issues and stripped_title,
            "extended",
            add_brand_suffix(strip_brand_suffix(stripped_title), row),
        ),
        (geo_metadata, "rebuilt", geo_metadata and geo_metadata[0]),
        (True, "manual_review", ""),
    )


def repaired_description(row: dict) -> dict:
    if not (
        is_eligible(row, "meta_action")
        and parse_issue_codes(row) & {"meta_too_long", "meta_too_short"}
    ):
        return row
    text = row["meta_description"]
    geo_metadata = build_geo_metadata(row)
    prefix = first_within_limit(155, *get_segment_prefixes(text))
    return apply_first_match(
        row,
        "meta",
        ("meta_too_long" in parse_issue_codes(row) and prefix, "trimmed", prefix),
        ("meta_too_long" in parse_issue_codes(row), "truncated", text[:152] + "..."),
        (
            row["url_type"] == "product",
            "extended",
            first_within_limit(
                155, text + get_brand_suffixes(row)[0], (text + SHORT_SUFFIX)[:155]
            ),
        ),
        (geo_metadata, "rebuilt", geo_metadata and geo_metadata[1]),
        (True, "manual_review", ""),
    )


def filled_description(row: dict) -> dict:
    if (
        "missing_meta" not in row["issue"]
        or row["meta_action"]
        or row["url_type"] == "category"
    ):
        return row
    title = row["title"] or row["new_title"]
    geo_metadata = build_geo_metadata(row)
    candidates = [
        prefix + suffix
        for suffix in get_brand_suffixes(row)
        for prefix in get_segment_prefixes(title)
        if prefix
    ]
    return apply_first_match(
        row,
        "meta",
        (
            row["url_type"] == "product" and title,
            "generated",
            first_within_limit(155, *candidates, title[:152] + "..."),
        ),
        (geo_metadata, "generated", geo_metadata and geo_metadata[1]),
        (True, "manual_review", row["new_meta"]),
    )


def group_reply_attempts(replies: list[dict]) -> dict[tuple[str, str], list[str]]:
    """Group the non-empty reply texts of the first and second attempts by task and URL."""
    newest_first = sorted(replies, key=lambda reply: -reply["reply_id"])
    texts = {
        (reply["task"], reply["url"], reply["attempt"]): reply["reply_text"]
        for reply in newest_first
    }
    return {
        key[:2]: [
            text for attempt in (1, 2) if (text := texts.get((*key[:2], attempt)))
        ]
        for key in texts
    }


def apply_generated_title(row: dict, replies: dict) -> dict:
    if row["title_action"] != "needs_ai":
        return row
    titles = [
        text.strip().strip('"').strip("'")
        for text in replies.get(("title", row["url"]), [])
    ]
    cases = [(30 <= len(title) <= 60, "ai_generated", title) for title in titles]
    return apply_first_match(
        row, "title", *cases, (True, "ai_failed", row["new_title"])
    )


def apply_generated_pair(row: dict, replies: dict) -> dict:
    if row["url_type"] != "category" or not row["category_label"]:
        return row
    pair = next(
        filter(None, map(_parse_valid_pair, replies.get(("pair", row["url"]), []))),
        None,
    )
    updates = zip(
        ("new_title", "new_meta"), pair or render_template(row["category_label"], row)
    )
    return (
        row
        | dict(updates)
        | dict.fromkeys(
            ("title_action", "meta_action"), "ai_seo" if pair else "ai_seo_fallback"
        )
    )


def _parse_valid_pair(text: str) -> tuple[str, str] | None:
    try:
        reply = json.loads(text.strip(), parse_constant=int)
        title = reply["meta_title"].strip()
        description = reply["meta_description"].strip()
    except (ValueError, TypeError, KeyError, AttributeError):
        return None
    return (
        (title, description)
        if 30 <= len(title) <= 60 and 70 <= len(description) <= 155
        else None
    )


def validated(row: dict) -> dict:
    title_length = len(row["new_title"])
    meta_length = len(row["new_meta"])
    if not title_length + meta_length:
        return row | {"validation_ok": None, "validation_notes": None}
    exempt_actions = ("", "manual_review")
    checks = {
        f"title too short ({title_length}c)": 0 < title_length < 30,
        f"title too long ({title_length}c)": title_length > 60,
        "AI title generation failed — manual fix needed": row["title_action"]
        == "ai_failed",
        "title_action set but new_title is empty": not title_length
        and row["title_action"] not in (*exempt_actions, "ai_failed"),
        f"meta too short ({meta_length}c)": 0 < meta_length < 70,
        f"meta too long ({meta_length}c)": meta_length > 155,
        "meta_action set but new_meta is empty": not meta_length
        and row["meta_action"] not in exempt_actions,
        "category_label missing for category/geo page": (
            row["url_type"] in ("category", "geo") and not row["category_label"]
        ),
    }
    notes = [note for note, failed in checks.items() if failed]
    return row | {"validation_ok": not notes, "validation_notes": "; ".join(notes)}

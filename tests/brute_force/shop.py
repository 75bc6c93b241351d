"""Pure-Python reference implementation of menu parsing, catalog loading and the metadata job."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from serpsmith.sources.schemas import EXPORT_ISSUES
from tests.brute_force import addresses, dom, rules
from tests.helpers import load, make_master_row


def load_menu_entries(data_dir: str) -> list[dict]:
    entries = []
    for menu in sorted(load(data_dir, "nav_menus"), key=lambda row: row["menu_id"]):
        parsed = []
        for list_id, entry_type in (("menu-catalogo", "category"), ("menu-geo", "geo")):
            lists = [
                ul
                for ul in dom.parse_html(menu["html"]).below("ul")
                if ul.attrs.get("id") == list_id
            ]
            if lists and menu["lang"] in ("es", "ca"):
                parsed += [
                    entry
                    for li in lists[0].below("li")
                    if (entry := _parse_menu_entry(li, lists[0], entry_type))
                ]
        entries += [
            menu | entry | {"entry_no": entry_no}
            for entry_no, entry in enumerate(parsed, 1)
        ]
    return entries


def _parse_menu_entry(item: dom.Node, root: dom.Node, entry_type: str) -> dict | None:
    path = [item, *item.above()[: item.above().index(root)]][::-1]
    items, sublists = path[0::2], path[1::2]
    if (
        any(node.name != "li" or not node.children("a") for node in items)
        or items[-1] is not item
        or any(
            [sublist] != parent.children("ul")[:1]
            for parent, sublist in zip(items, sublists)
        )
    ):
        return None
    links = [node.children("a")[0] for node in items]
    urls = [link.attrs.get("href", "").strip() for link in links]
    texts = ["".join(fragment.strip() for fragment in link.texts()) for link in links]
    if entry_type == "geo":
        return (
            {"entry_type": entry_type, "url": urls[0], "label": texts[0]}
            if len(items) == 1
            else None
        )
    if any("catalogo" in url or "cataleg" in url for url in urls):
        return None
    names = [" ".join(map(str.capitalize, text.split())) for text in texts]
    repeats_parent = len(names) > 1 and names[-1].casefold().startswith(
        names[-2].casefold()
    )
    label = " ".join(names[:-2] + names[-1:] if repeats_parent else names)
    return {
        "entry_type": entry_type,
        "url": urls[-1],
        "label": label,
        "names": names,
        "urls": urls,
    }


def deduplicate_entries(entries: list[dict]) -> dict[tuple[str, str], dict]:
    return {(entry["lang"], addresses.key(entry["url"])): entry for entry in entries}


def build_master(data_dir: str) -> list[dict]:
    labels = deduplicate_entries(load_menu_entries(data_dir))
    known_issues = [
        line
        for line in load(data_dir, "crawl_issues")
        if line["export_name"] in EXPORT_ISSUES
    ]
    known_issues.sort(
        key=lambda line: (
            list(EXPORT_ISSUES).index(line["export_name"]),
            line["line_no"],
        )
    )
    by_url = defaultdict(list)
    for line in known_issues:
        by_url[line["address"] or ""].append(line)
    return [
        make_master_row(
            seq,
            url=url,
            lang=addresses.detect_language(url),
            url_type=addresses.url_type(url),
            issue=",".join(
                sorted({EXPORT_ISSUES[line["export_name"]] for line in lines})
            ),
            category_label=labels.get(
                (addresses.detect_language(url), addresses.key(url)), {"label": ""}
            )["label"],
            **{
                field: next(
                    (line[field] for line in lines if (line[field] or "").strip()), ""
                )
                for field in ("title", "meta_description")
            },
        )
        for seq, (url, lines) in enumerate(by_url.items())
    ]


def load_catalog(data_dir: str) -> dict[tuple[str, int], dict]:
    """Load resources keyed by (type, id). ``fields`` maps each name to text or a list of (language id, text)."""
    return {
        (row["resource_type"], row["resource_id"]): row
        | {
            "fields": (
                parse_xml_fields(row["body"]) if row["get_status"] == 200 else None
            )
        }
        for row in load(data_dir, "cms_resources")
    }


def parse_xml_fields(body: str | None) -> dict | None:
    def get_text(element: minidom.Element) -> str:
        return "".join(
            node.data for node in element.childNodes if hasattr(node, "data")
        )

    try:
        document = minidom.parseString(body or "")
    except ExpatError:
        return None
    return {
        element.tagName: (
            [
                (int(entry.getAttribute("id")), get_text(entry))
                for entry in element.getElementsByTagName("language")
            ]
            if element.tagName
            in ("name", "description", "meta_title", "meta_description")
            else get_text(element)
        )
        for element in document.getElementsByTagName("*")
    }


def get_language_id(row: dict) -> int:
    return 2 if row["lang"] == "ca" else 1


def get_resource_name(resource: dict | None, target_lang_id: int) -> str:
    names = ((resource or {}).get("fields") or {}).get("name", [])
    return next(
        (name.strip() for lang_id, name in names if lang_id == target_lang_id), ""
    )


def parse_int(text: object) -> int | None:
    return int(text) if re.fullmatch(r"\s*-?[0-9]+\s*", str(text)) else None


def get_category_path(resources: dict, category: object) -> list[int]:
    """Return the ids from the root down to a category, or an empty list if no root is reachable."""
    path, category_id = [], parse_int(category)
    while category_id not in path and (
        fields := resources.get(("category", category_id), {}).get("fields")
    ):
        path.insert(0, category_id)
        if (category_id := parse_int(fields.get("id_parent"))) == 0:
            return path
    return []


def backfill_row(row: dict, resources: dict) -> dict:
    if (row["title"], row["url_type"], row["status"]) != ("", "product", "pending"):
        return row | {"outcome": "untouched"}
    product_id = addresses.resource_id(row["url"], "product")
    product = resources.get(
        ("product", product_id), {"get_status": 404, "fields": None}
    )
    if product_id is not None and product["get_status"] == 404:
        return row | {"outcome": "not_found", "status": "title_fetch_404"}
    names = sorted(
        (product["fields"] or {}).get("name", []),
        key=lambda name: name[0] != get_language_id(row),
    )
    if names:
        return row | {"outcome": "fetched", "title": names[0][1].strip()}
    return row | {"outcome": "error", "status": "title_fetch_error"}


def plan_row_update(row: dict, resources: dict) -> dict | None:
    if row["status"] != "pending" or not row["new_title"] + row["new_meta"]:
        return None
    url_type = row["url_type"]
    resource_id = addresses.resource_id(row["url"], row["url_type"])
    if url_type == "cms" and resource_id is None:
        slug = addresses.split_path_segments(row["url"])[-1]
        ids = [
            key[1]
            for key, page in resources.items()
            if key[0] == "cms" and page["slug"] == slug
        ]
        resource_id = min(ids, default=None)
    fields = resources.get((url_type, resource_id), {}).get("fields")
    requires_fields = url_type != "category" and fields is not None
    failure_conditions = {
        "geo_skipped": url_type == "geo",
        "unhandled_type": url_type not in ("product", "category", "cms"),
        "no_id": resource_id is None,
        "get_failed": fields is None,
        "no_title_field": requires_fields
        and row["new_title"]
        and "meta_title" not in fields,
        "no_description_field": requires_fields
        and row["new_meta"]
        and "meta_description" not in fields,
    }
    outcome = next(
        (name for name, applies in failure_conditions.items() if applies), "ok"
    )
    return row | {
        "lang_id": get_language_id(row),
        "resource_id": resource_id,
        "outcome": outcome,
        "title_preview": row["new_title"][:40] if outcome == "ok" else None,
        "meta_preview": row["new_meta"][:40] if outcome == "ok" else None,
    }


def publish_row(row: dict, resources: dict) -> dict:
    plan = plan_row_update(row, resources)
    if plan is None:
        return row | {"outcome": None}
    outcome = plan["outcome"]
    if outcome == "ok" and resources[row["url_type"], plan["resource_id"]][
        "put_status"
    ] not in (200, 201):
        outcome = "put_failed"
    status_by_outcome = {
        "ok": "written",
        "geo_skipped": "write_skipped_geo",
        "unhandled_type": "pending",
        "no_id": "pending",
    }
    return row | {
        "outcome": outcome,
        "status": status_by_outcome.get(outcome, "write_error"),
    }


def build_change_set(master: list[dict], resources: dict) -> list[dict]:
    changes = {}
    for row in sorted(master, key=lambda record: record["seq"]):
        plan = plan_row_update(row, resources)
        if plan and plan["outcome"] == "ok":
            key = (row["url_type"], plan["resource_id"], plan["lang_id"])
            empty_change = dict(
                zip(("resource_type", "resource_id", "lang_id"), key),
                new_title="",
                new_meta="",
            )
            change = changes.setdefault(key, empty_change | {"url_count": 0})
            change["url_count"] += 1
            change.update(
                {field: row[field] for field in ("new_title", "new_meta") if row[field]}
            )
    return list(changes.values())


def run_repair_stages(
    master: list[dict], resources: dict, stored_replies: list[dict]
) -> tuple[list[dict], Counter]:
    """Run all stages through validation and return the rows and the row counts per (stage, outcome)."""
    counts = Counter()
    replies = rules.group_reply_attempts(stored_replies)
    master = [backfill_row(row, resources) for row in master]
    counts.update(
        ("backfill", row["outcome"]) for row in master if row["outcome"] != "untouched"
    )
    for stage, action, rule in (
        ("title_repair", "title_action", rules.repaired_title),
        ("description_repair", "meta_action", rules.repaired_description),
        (
            "title_generation",
            "title_action",
            lambda row: rules.apply_generated_title(row, replies),
        ),
        ("description_fill", "meta_action", rules.filled_description),
    ):
        before, master = master, list(map(rule, master))
        counts.update(
            (stage, new[action])
            for old, new in zip(before, master)
            if old[action] != new[action]
        )
    master = [
        rules.validated(rules.apply_generated_pair(row, replies)) for row in master
    ]
    counts.update(
        (
            "category_generation",
            row["title_action"] if row["category_label"] else "no_label",
        )
        for row in master
        if row["url_type"] == "category"
    )
    validation_results = [
        row["validation_ok"] for row in master if row["validation_ok"] is not None
    ]
    counts.update(("validation", "pass" if ok else "fail") for ok in validation_results)
    return master, counts


def run_full_pipeline(master: list[dict], data_dir: str) -> tuple[list[dict], Counter]:
    """Run all stages through publishing and return the rows and the row counts per (stage, outcome)."""
    resources = load_catalog(data_dir)
    master, counts = run_repair_stages(
        master, resources, load(data_dir, "model_replies")
    )
    master = [publish_row(row, resources) for row in master]
    counts.update(("publish", row["outcome"]) for row in master if row["outcome"])
    return master, counts

from __future__ import annotations

import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest

from serpsmith.plans import speed, speed_sql
from tests.brute_force import addresses, crawl
from tests.helpers import (
    SITE_URL,
    assert_rows,
    at,
    make_event,
    make_fetch,
    load,
    run_sql,
    write_tables,
)


def expected_asset_findings(page: crawl.Page) -> list[tuple]:
    findings, preconnected_hosts = [], set()
    for asset in page.assets():
        asset_url = asset["asset_url"]
        rel_tokens = (asset["rel"] or "").split()
        is_placeholder = asset["tag_name"] == "img" and urlsplit(
            asset_url or ""
        ).path.lower().endswith(".gif")
        is_placeholder = is_placeholder and asset["background_url"] is not None
        effective_url = asset["background_url"] if is_placeholder else asset_url
        host = urlsplit(asset_url or "").hostname or ""
        extension = urlsplit(effective_url or "").path.lower().split(".")[-1]
        is_font = (
            asset["tag_name"] == "link"
            and "stylesheet" in rel_tokens
            and host.startswith("fonts.")
        )
        image_rules = {
            "placeholder_background": is_placeholder,
            "no_dimensions": not asset["has_dimensions"],
            "no_srcset": not asset["has_srcset"] and extension != "svg",
            "not_webp": extension in ("jpg", "jpeg", "png"),
        }
        font_rules = {
            "font_no_swap": is_font and "display=swap" not in asset_url,
            "font_no_preconnect": is_font and host not in preconnected_hosts,
        }
        rules = image_rules if asset["tag_name"] == "img" else font_rules
        findings += [
            (page.url, asset["asset_no"], name, effective_url)
            for name, applies in rules.items()
            if applies
        ]
        if asset["tag_name"] == "link" and "preconnect" in rel_tokens:
            preconnected_hosts.add(host)
    return findings


def is_cacheable(cache_control: str | None) -> bool:
    directives = {
        directive.strip() for directive in (cache_control or "").lower().split(",")
    }
    max_ages = [
        int(match[1])
        for directive in directives
        if (match := re.fullmatch("max-age=([0-9]+)", directive))
    ]
    return any(max_ages) and not directives & {"no-store", "no-cache"}


def count_render_blocking(page: crawl.Page) -> tuple[int, int, int]:
    candidates = [
        asset
        for asset in page.assets()
        if asset["in_head"] and asset["asset_url"] and not asset["is_deferred"]
    ]
    stylesheets = [
        asset
        for asset in candidates
        if asset["tag_name"] == "link" and "stylesheet" in (asset["rel"] or "").split()
    ]
    style_count = sum(asset["media"] != "print" for asset in stylesheets)
    script_count = sum(
        asset["tag_name"] == "script" and asset["type_attr"] != "module"
        for asset in candidates
    )
    return style_count, script_count, style_count + script_count


@pytest.fixture(scope="module")
def current(any_dir) -> dict[str, crawl.Page]:
    return crawl.load_current_pages(any_dir)


def test_assets_match_brute_force(spark, any_dir, current):
    assert_rows(
        speed.page_assets(spark, any_dir),
        [row for page in current.values() for row in page.assets()],
    )


def test_findings_match_brute_force(spark, any_dir, current):
    expected = [
        row for page in current.values() for row in expected_asset_findings(page)
    ]
    assert_rows(speed.asset_findings(spark, any_dir), expected)


def test_blocking_counts_match_brute_force(spark, any_dir, current):
    expected = [(url, *count_render_blocking(page)) for url, page in current.items()]
    assert_rows(speed.render_blocking_counts(spark, any_dir), expected)


def test_speed_audit_matches_brute_force(spark, any_dir, current):
    runs = {run["run_id"]: run for run in load(any_dir, "lab_runs")}
    assessments = run_sql(speed_sql.VITALS_ASSESSMENT_SQL, any_dir).to_pylist()
    expected = []
    for page_weight in run_sql(speed_sql.PAGE_WEIGHT_SQL, any_dir).to_pylist():
        run, page = runs[page_weight["run_id"]], current.get(page_weight["url"])
        field_vitals = [
            row
            for row in assessments
            if (row["origin"], row["device"]) == (run["origin"], run["device"])
        ]
        counts = (
            Counter(finding[2] for finding in expected_asset_findings(page))
            if page
            else None
        )
        audit_metrics = {
            "lab_lcp": run["timings"]["lcp"],
            "field_lcp": next(
                (row["p75"] for row in field_vitals if row["metric"] == "LCP"), None
            ),
            "field_passed": field_vitals[0]["passed"] if field_vitals else None,
            "blocking_total": page and count_render_blocking(page)[2],
            "placeholder_images": page and counts["placeholder_background"],
            "font_findings": page
            and counts["font_no_swap"] + counts["font_no_preconnect"],
        }
        expected.append(run | page_weight | audit_metrics)
    assert_rows(speed.speed_audit(spark, any_dir), expected)


def test_handles_asset_markup_edge_cases(spark, tmp_path):
    head = """
        <link rel="STYLESHEET preload" href="//FONTS.example/a?x=1&amp;display=swap">
        <link rel=preconnect href=https://fonts.example><link rel=stylesheet href="http://fonts.example/b">
        <link rel="stylesheets" href="//fonts.other/c"><link rel=stylesheet href=" " media=" PRINT ">
        <script async=false src=/a.js></script><script src="/b.js" data-defer />"""
    body = """<img><img alt="width=1 height=1 > srcset" src="/A.PNG?v=.svg#x"><imgs src=/no.png>
        <img src=/p.gif style='color: red; background: url( &quot;/real.svg&quot; )' width height>"""
    data_dir = write_tables(
        tmp_path,
        site_pages=[make_fetch(1, "/a", head, body), make_fetch(2, "/b", html="")],
    )
    pages = crawl.load_current_pages(data_dir).values()
    assert_rows(
        speed.page_assets(spark, data_dir),
        [row for page in pages for row in page.assets()],
    )
    assert_rows(
        speed.asset_findings(spark, data_dir),
        [row for page in pages for row in expected_asset_findings(page)],
    )
    assert_rows(
        speed.render_blocking_counts(spark, data_dir),
        [(f"{SITE_URL}/a", 2, 1, 3), (f"{SITE_URL}/b", 0, 0, 0)],
    )


def test_blocking_counts_include_duplicate_assets(spark, tmp_path):
    head = (
        '<link rel="stylesheet" href="/a.css">' * 27
        + '<script src="/a.js"></script>' * 24
    )
    data_dir = write_tables(
        tmp_path,
        site_pages=[make_fetch(1, "/", head, '<script src="/late.js"></script>')],
    )
    assert_rows(
        speed.render_blocking_counts(spark, data_dir).drop("url"), [(27, 24, 51)]
    )


def test_head_is_implied_when_head_tag_is_omitted(spark, tmp_path):
    asset_tags = "<link rel=stylesheet href=a.css><script src=a.js></script>"
    pages = [
        make_fetch(
            1, "/minified", html=f"<title>T</title>{asset_tags}<body>{asset_tags}"
        )
    ]
    pages += [make_fetch(2, "/early", html=f"{asset_tags}<head>")]
    counts_df = speed.render_blocking_counts(
        spark, write_tables(tmp_path, site_pages=pages)
    )
    assert_rows(
        counts_df, [(f"{SITE_URL}/minified", 1, 1, 2), (f"{SITE_URL}/early", 0, 0, 0)]
    )


def test_shared_assets_match_brute_force(spark, any_dir, current):
    pages_by_asset = defaultdict(set)
    blocked_pages = defaultdict(set)
    transfers_by_asset = defaultdict(list)
    for page in current.values():
        background_urls = {
            asset_no: url
            for _, asset_no, name, url in expected_asset_findings(page)
            if name == "placeholder_background"
        }
        for asset in page.assets():
            asset_url = re.sub(
                "^/(?!/)",
                f"{SITE_URL}/",
                background_urls.get(asset["asset_no"], asset["asset_url"]) or "",
            )
            asset_url, is_stylesheet = (
                re.sub("^//", "https://", asset_url),
                "stylesheet" in (asset["rel"] or "").split(),
            )
            if asset_url and (asset["tag_name"] != "link" or is_stylesheet):
                pages_by_asset[asset_url].add(page.url)
                is_blocking_by_tag = {
                    "link": asset["media"] != "print",
                    "script": asset["type_attr"] != "module",
                }
                if (
                    asset["in_head"]
                    and not asset["is_deferred"]
                    and is_blocking_by_tag.get(asset["tag_name"])
                ):
                    blocked_pages[asset_url].add(page.url)
    page_key_by_event = {
        row["event_id"]: addresses.key(row["page_url"])
        for row in load(any_dir, "web_events")
        if row["event_name"] == "page_view"
        and None not in (row["user_id"], row["page_url"])
        if "2026-05-04" <= row["event_ts"].date().isoformat() <= "2026-05-31"
    }
    view_counts = Counter(page_key_by_event.values())
    latest_run_ids = run_sql(speed_sql.PAGE_WEIGHT_SQL, any_dir)["run_id"].to_pylist()
    for run in (
        run for run in load(any_dir, "lab_runs") if run["run_id"] in latest_run_ids
    ):
        for transfer in filter(None, run["transfers"] or []):
            transfers_by_asset[transfer["asset_url"]].append(
                transfer | {"uncached": not is_cacheable(transfer["cache_control"])}
            )

    def get_max_metric(asset_url: str, metric: str) -> object:
        return max(
            (
                row[metric]
                for row in transfers_by_asset[asset_url]
                if row[metric] is not None
            ),
            default=None,
        )

    expected = [
        (
            asset_url,
            len(page_urls),
            len(blocked_pages[asset_url]),
            sum(view_counts[key] for key in set(map(addresses.key, page_urls))),
        )
        + tuple(
            get_max_metric(asset_url, metric)
            for metric in ("size_bytes", "blocking_ms", "uncached")
        )
        for asset_url, page_urls in pages_by_asset.items()
    ]
    assert_rows(speed.shared_asset_impact(spark, any_dir), expected)


@pytest.mark.usefixtures("no_broadcast")
def test_page_view_counts_once_per_asset_across_url_variants(spark, tmp_path):
    stylesheet = '<link rel="stylesheet" href="/a.css">'
    placeholder_images = '<img src="/blank.gif" style="background: url(//cdn.example/b.jpg)"><img src="">'
    fetches = [
        make_fetch(1, "/es/", stylesheet * 2 + "<link rel=icon href=/i.png>"),
        make_fetch(2, "/es/?p=2", "", stylesheet + placeholder_images),
    ]
    fetches += [
        make_fetch(
            3,
            "/ca/",
            f'<link rel="stylesheet" href="{SITE_URL}/a.css"><script src="c.js" defer></script>',
        )
    ]
    events = [
        make_event(1, at()),
        make_event(1, at()),
        make_event(2, at(), page_url="/es"),
        make_event(3, at(), user_id=None),
    ]
    events += [make_event(4, at(0, "2026-05-03")), make_event(5, at(), "scroll")]
    transfers = [(900, "no-store"), (10, "max-age=60")]
    runs = [
        {
            "run_id": run_id,
            "run_at": at(run_id),
            "url": "/x",
            "device": "mobile",
            "timings": {},
        }
        | {
            "transfers": [
                None,
                {
                    "asset_url": f"{SITE_URL}/a.css",
                    "size_bytes": size,
                    "cache_control": cache_control,
                },
            ]
        }
        for run_id, (size, cache_control) in enumerate(transfers)
    ]
    assert_rows(
        speed.shared_asset_impact(
            spark,
            write_tables(
                tmp_path, site_pages=fetches, web_events=events, lab_runs=runs
            ),
        ),
        [
            (f"{SITE_URL}/a.css", 3, 2, 2, 10, None, False),
            ("https://cdn.example/b.jpg", 1, 0, 2, None, None, None),
            ("c.js", 1, 0, 0, None, None, None),
        ],
    )

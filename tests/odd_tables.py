"""Generators for small, random test tables with frequent ties, nulls and boundary values."""

from __future__ import annotations

import json
import random
from datetime import date

from serpsmith.operators.speed import LAB_TIMINGS
from serpsmith.sources.schemas import EXPORT_ISSUES
from tests.helpers import SITE_URL, at, make_fetch, make_master_row

NAN, INFINITY = float("nan"), float("inf")
PATHS = [
    "",
    "/es/",
    "/ca",
    "/es/7-a",
    "/es/7-a?p=2",
    "/es/7-a/",
    "/ca/8-b.html",
    "/es/geo/1-c",
    "/es/blog/d",
]
# The last two URLs sort in opposite orders by code point and by UTF-16 code unit.
URLS = [SITE_URL + path for path in [*PATHS, "/Z", "/\N{FULLWIDTH TILDE}", "/📚"]]
QUERIES = ["libros", "Libros", "libros ", "", "\N{FULLWIDTH TILDE}", "📚"]
ORIGINS = [SITE_URL, "https://blog.shop.example"]


def rows(rng: random.Random, count: int, key: str, **choices: list) -> list[dict]:
    return [
        {key: row_id}
        | {column: rng.choice(values) for column, values in choices.items()}
        for row_id in rng.sample(range(-count, count), count)
    ]


def make_search_tables(rng: random.Random) -> dict[str, list[dict]]:
    days = [(2, 28), (3, 1), (3, 31), (4, 1), (4, 30), (5, 3), (5, 4), (5, 28), (5, 29)]
    return {
        "search_daily": rows(
            rng,
            1_200,
            "row_id",
            search_date=[date(2026, *day) for day in days],
            url=URLS,
            search_query=[None, *QUERIES],
            search_type=["web", "web", "web", "Web"],
            url_clicks=[0, 0, 0, 0, 1, 4, -1, None],
            impressions=[0, 0, 1, 5, 20, 100, None],
            avg_position=[1.0, 50.0, 50.0, 50.5, 90.25, 0.5, NAN, INFINITY, None],
            exported_at=[at(0), at(1)],
        ),
        "watchlist": [
            {"kind": kind, "watched": watched}
            for kind in ("url", "query", "URL")
            for watched in (URLS + QUERIES) * 2
        ],
        "crawl_issues": rows(
            rng,
            60,
            "line_no",
            export_name=[*EXPORT_ISSUES, "x"],
            address=[*URLS, *PATHS, None],
        ),
        "master_urls": [
            make_master_row(
                seq,
                url=url,
                url_type=rng.choice("abcd"),
                status=rng.choice(["written", "pending"]),
            )
            for seq, url in enumerate([*URLS, "unseen"])
        ],
    }


def make_speed_tables(rng: random.Random) -> dict[str, list[dict]]:
    boundary_values = [0.0, 0.1, 0.25, 200.0, 500.0, 800.0, 1800.0, 2500.0, 4000.0]
    samples = rows(
        rng,
        3_000,
        "sample_id",
        sampled_at=[
            at(seconds, day)
            for day in ("2026-04-13", "2026-05-11")
            for seconds in (-1e-6, 0)
        ]
        + [at()] * 8,
        origin=[SITE_URL] * 60 + ORIGINS,
        url=[URLS[0]] * 4 + [*URLS[1:4], None],
        device=["mobile", "desktop", "", None],
        metric=["LCP", "INP", "CLS", "TTFB", "lcp"],
        reading=[*boundary_values, 1e300, -0.0, -1.0, NAN, INFINITY, None],
    )
    cache_headers = [
        None,
        "",
        "max-age=0",
        " Public ,\tMAX-AGE=007 ",
        "s-maxage=9",
        "max-age=9,No-Cache",
        "max-age=1.5",
    ]
    transfers = rows(
        rng,
        200,
        "unused",
        asset_url=[None, *URLS[-4:]],
        mime=[None, "IMAGE/PNG", "image/WebP; q=1", "text/image/"],
        size_bytes=[None, 0, -5, 5, 5, 2**40],
        cache_control=[*cache_headers, "max-age=" + "9" * 30, "no-cache=x, max-age=1"],
        blocking_ms=[None, 0, 3],
    )
    runs = rows(
        rng,
        80,
        "run_id",
        run_at=[at(0), at(1)],
        origin=ORIGINS,
        url=URLS,
        page_type=["home", "product", "Home", None],
        device=["mobile", "mobile", "desktop", "desktop", "watch"],
        score=[None, 0, 55, 100],
        timings=[
            None,
            {},
            *rows(
                rng,
                8,
                "unused",
                **dict.fromkeys(LAB_TIMINGS[:-2], [*boundary_values, NAN, None]),
            ),
        ],
        transfers=[
            None,
            [],
            *(rng.sample([*transfers, *[None] * 20], size) for size in range(1, 12)),
        ],
    )
    return {"vitals_samples": samples + samples[:300], "lab_runs": runs}


def site_pages(rng: random.Random) -> list[dict]:
    """Generate properly nested HTML pages with varied case, quoting and whitespace."""

    def render_attribute(name: str, value: str) -> str:
        variants = [f'{name}="{value}"', f"{name.upper()} =\n'{value}'"]
        if value and not set(value) & set(" >\n"):
            variants.append(f"{name}={value}")
        return rng.choice(variants if value else [*variants, name])

    def render_element(
        name: str, content: str | None = None, /, **attr_choices: list[str | None]
    ) -> str:
        attrs = {key: rng.choice(values) for key, values in attr_choices.items()} | {
            "data-x": "a > <img src=b>"
        }
        rendered_attrs = [
            render_attribute(key, value)
            for key, value in attrs.items()
            if value is not None
        ]
        start_tag = f"<{rng.choice([name, name.upper()])} {' '.join(rng.sample(rendered_attrs, len(rendered_attrs)))}"
        return (
            start_tag + rng.choice([">", " />"])
            if content is None
            else f"{start_tag}>{content}</{name} >"
        )

    texts = ["", " ", "Mar &amp; cel", "a\n\xa0b&#x21;", "x" * 30, "y" * 70]
    texts += ["1.250,00 €", "$7.5", "http://a/UsedCondition"]
    asset_urls = [None, "", " /a.GIF?x ", "/b.jpg#c", "/c.svg"]
    asset_urls += ["//Fonts.example/?a&amp;display=swap", "http://fonts.example"]
    schema_types = [
        "Product",
        "Book",
        "WebSite",
        "BookStore",
        "BreadcrumbList",
        "product",
    ]
    props = [
        "name",
        "url",
        "image",
        "description",
        "author",
        "price",
        "itemCondition",
        "ratingValue",
        "reviewCount",
    ]
    nested_props = ["offers", "offers", "author", "aggregateRating", "itemListElement"]

    def make_json_value(depth: int) -> object:
        members = (
            {
                name: make_json_value(depth - 1)
                for name in rng.sample(props + nested_props, 6)
            }
            if depth
            else None
        )
        return rng.choice(
            [members, members, members, rng.choice([*texts, 12, True]), [members, "z"]]
        )

    def make_head_fragment() -> str:
        entity = {"@type": rng.choice(schema_types)} | {
            name: make_json_value(1) for name in rng.sample(props + nested_props, 7)
        }
        json_ld_blocks = [entity, [entity, 1], {"@graph": [entity, entity]}]
        rel_values = [
            "stylesheet",
            " Preload StyleSheet",
            "preconnect",
            "Alternate",
            None,
        ]
        return rng.choice(
            [
                render_element("title", rng.choice(texts)),
                render_element(
                    "meta",
                    name=["description", "Description", "x"],
                    content=[None, *texts],
                ),
                render_element(
                    "link",
                    rel=rel_values,
                    href=asset_urls,
                    media=[None, "PRINT", "all"],
                ),
                render_element(
                    "link",
                    rel=rel_values[3:],
                    href=[None, *URLS],
                    hreflang=["es", " CA-es", "x-default", ""],
                ),
                render_element(
                    "script",
                    "'<img src=no>'",
                    src=asset_urls,
                    defer=[None, ""],
                    type=[None, "Module"],
                ),
                render_element(
                    "script",
                    json.dumps(rng.choice(json_ld_blocks)),
                    type=["application/ld+json"],
                ),
                "<!-- <link rel=stylesheet href=no> <p itemscope> -->",
            ]
        )

    def make_body_fragment(depth: int) -> str:
        inner_html = (
            "".join(make_body_fragment(depth - 1) for _ in range(rng.randrange(4)))
            if depth
            else rng.choice(texts)
        )
        return rng.choice(
            [
                render_element(
                    "div",
                    inner_html,
                    itemscope=[""],
                    itemtype=[
                        None,
                        *(
                            f"https://s/{schema_type}"
                            for schema_type in schema_types[:3]
                        ),
                    ],
                ),
                render_element(
                    "div", inner_html, itemscope=[""], itemprop=nested_props
                ),
                render_element(
                    "span",
                    inner_html,
                    itemprop=[None, *props],
                    content=[None, None, *texts[:3]],
                ),
                render_element(
                    "a", inner_html, itemprop=[None, "url"], href=[None, *PATHS]
                ),
                render_element(
                    "img",
                    src=asset_urls,
                    style=[None, "b: url( /r.png )"],
                    width=[None, "1"],
                    height=["1"],
                ),
            ]
        )

    def make_page(fetch_id: int) -> dict:
        head = "\n".join(make_head_fragment() for _ in range(rng.randrange(12)))
        unique_urls = [
            f"{SITE_URL}/es/{fetch_id}-p.html",
            f"{SITE_URL}/ca/{fetch_id}-c",
            f"{SITE_URL}/es?{fetch_id}",
        ]
        url = rng.choice(URLS + unique_urls * 9)
        status = rng.choice([200] * 9 + [404])
        return make_fetch(
            fetch_id,
            "",
            head,
            make_body_fragment(3) + make_body_fragment(3),
            url=url,
            http_status=status,
        )

    return [make_page(fetch_id) for fetch_id in range(400)]

"""Tests for main text extraction. All pages are synthetic, including the malformed ones."""

from __future__ import annotations

import random
import re
import subprocess
import sys
from functools import reduce
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from serpsmith.llm import extraction, jobs
from serpsmith.llm.articles import PageLayout, main_text
from serpsmith.llm.extraction import extract_main_text, infer_wrappers
from serpsmith.llm.wrappers import (
    Term,
    align,
    dumps,
    generalise,
    prune_to_size,
    loads,
    parse,
    to_pattern,
)
from tests.helpers import assert_rows, load, records
from tests.llm.corpus import prose, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
TAG_SOUP_FRAGMENTS = "<p>x <h2>y <h3>z <h4>z <ul> </ul> <li>w </p>v".split()
TEMPLATES = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><script>a = "</p><article>"</script></head><body>
        <header><h1>The Site</h1><nav>{links}</nav></header><!-- <p>{advert}</p> -->
        <div class="cookie-notice">{notice}</div>
        <main><article><header><h1>{title}</h1></header>{first}<div class="adSlot">{advert}</div>{rest}
        <footer>{advert}</footer></article><section id="comments"><article>{comments}</article></section></main>
        <aside>{teaser}</aside><form><label>Your name</label><textarea>{advert}</textarea></form>
        <footer>{notice}</footer>""",
    "named boxes": """<div id="top">{links}</div><div class="page has-sidebar"><div class="sidebar">{teaser}</div>
        <div class="post post-{number}"><h1>{title}</h1><div class="entry">{first}<p class="legal">{notice}</p>{rest}
        <div class="more">{links}</div></div><div class="comment-list">{comments}</div></div></div>""",
    "meaningless names": """<div class="c1">{links}</div><div class="c2">{notice}</div><div class="c3">{teaser}</div>
        <div class="c4"><h1>{title}</h1>{first}<div class="c5">{notice}</div>{rest}</div>
        <div class="c6">{comments}</div>""",
    "bare boxes": """<div>{links}</div><div><div>{teaser}</div><div><h1>{title}</h1>{first}{rest}</div>
        <div><h3>Readers say</h3>{comments}</div></div><div>{notice}</div>""",
    "table": """<FORM><TABLE><TR><TD COLSPAN=2>{links}<TR><TD>{teaser}<TD><H1>{title}</H1>{first}{rest}
        <TR><TD>{notice}</TABLE></FORM>""",
}
# Articles whose content resembles boilerplate. Each must yield its title, headings and all three paragraphs.
ARTICLE_BODY_TEMPLATE = "<p>{0}</p><h2>{1}</h2><p>{2}</p><p>{3}</p>"
MISLEADING_TEMPLATES = {
    "a named section": "<article><h1>{title}</h1><p>{0}<section id=discussion><h2>{1}</h2><p>{2}</section><p>{3}",
    "no heading": "<article><h1>{title}</h1><p>{0}<h2>{1}</h2><section id=related-work><p>{2}</section><p>{3}",
    "a heading's slug": "<article><h1>{title}</h1><p>{0}<h2 id=social-impact-of-advertising>{1}</h2><p>{2}<p>{3}",
    "a tag's slug": f"<article class='post tag-social tag-ads'><h2>{{title}}</h2>{ARTICLE_BODY_TEMPLATE}</article>",
    "a frame": f"<div class='page has-sidebar'><article><h2>{{title}}</h2>{ARTICLE_BODY_TEMPLATE}</article></div>",
    "a form around the page": f"<form><h2>{{title}}</h2><div class=body>{ARTICLE_BODY_TEMPLATE}</div></form>",
    "a page builder": f"<h1>{{title}}</h1><div class=builder-widget-container>{ARTICLE_BODY_TEMPLATE}</div>",
    "a linked heading": "<article><h1>{title}</h1><p>{0}<h2><a href=#part>{1}</a></h2><p>{2}<p>{3}",
    "inline adverts": """<article><h1>{title}</h1><p>{0} <ins class=advert>{other}<ins>!</ins>!</ins><h2>{1}</h2>
        <ins class=advert><div>{other}</div></ins><p>{2}<span hidden>{other}<p><img class=ad><i class=comment>{3}""",
    "true furniture": f"""<article><h1>{{title}}</h1>{ARTICLE_BODY_TEMPLATE}<h3>Further reading</h3><ul><li><a href=/>{{other}}</a></ul>
        <div class=related><h3>More</h3><p><a href=/>{{other}}</a></div><div class=share>{{other}}</div>
        <div id=discussion><h2>Readers say</h2><div class=post><p>{{other}}</div><div class=post><p>{{0}}</div>""",
}


def make_misleading_page(
    rng: random.Random, template: str, heading: str | None = None
) -> tuple[str, str]:
    title, boilerplate, *blocks = (
        prose(rng, n_words) for n_words in (5, 12, 60, 3, 40, 50)
    )
    blocks[1] = heading or blocks[1]
    body = template.format(*blocks, title=title, other=boilerplate)
    page = f"<header><h1>The Site</h1><nav><a href=/>Home</a></nav></header><div>{body}</div><footer>{boilerplate}</footer>"
    return page, "\n\n".join([title, *blocks])


def make_page(rng: random.Random, template: str) -> tuple[str, str]:
    """Return the HTML of a random page and its expected article text."""
    block_formats = [
        "<p>{}</p>",
        "<p>{}</p>",
        "<p><b>{}<br>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote>{}</blockquote>",
    ]
    title, *blocks = (
        prose(rng, n_words)
        for n_words in [5, *rng.choices(range(20, 80), k=rng.randint(1, 7))]
    )
    page = template.format(
        number=rng.randrange(10**5),
        title=title,
        first=f"<p>{blocks[0]}</p>",
        rest="".join(rng.choice(block_formats).format(block) for block in blocks[1:]),
        links=" | ".join(
            f"<a href='/{n}'>{prose(rng, 4)}</a>" for n in range(rng.randint(3, 9))
        ),
        comments="".join(
            f"<div><p>{prose(rng, 60)}</p></div>" for _ in range(rng.randint(0, 8))
        ),
        teaser=f"<p>{prose(rng, 25)}</p>",
        advert=prose(rng, 12),
        notice="The same words stand on every page of this site.",
    )
    return page, "\n\n".join([title, *blocks])


def induce_wrapper(*pages: str) -> Term:
    return reduce(align, (generalise(parse(page)) for page in pages))


def add_page_specific_attributes(rng: random.Random, page: str) -> str:
    """Add random numeric ids to containers, hashed classes to paragraphs, and tag slugs to the post element."""
    slugs = " ".join(
        f"tag-{letter}" for letter in rng.sample("abcdefghijklmnopqrstuvwxyz", 3)
    )
    page = page.replace('class="post post-', f'class="post {slugs} post')
    page = re.sub(
        "<(div|article|TD)",
        lambda tag: f"{tag[0]} id=c{rng.randrange(10**5, 10**6)}",
        page,
    )
    return re.sub("<p>", lambda _: f"<p class=css-{rng.getrandbits(48):x}>", page)


def test_mismatches_become_slots_optionals_and_repeats():
    wrapper = induce_wrapper(
        "<h1>a</h1><dl><dt>b<dd>c<dt>d<dd>e</dl>",
        "<h1>f</h1><p class=note>g<dl><dt>h<dd>i</dl>",
    )
    assert to_pattern(loads(dumps(wrapper))) == (
        "<page><h1>#text</h1>(<p note>#text</p>)?<dl>(<dt>#text</dt><dd>#text</dd>)+</dl></page>"
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS), max_size=7), min_size=2))
def test_wrapper_matches_every_aligned_page(fragment_lists):
    pages = ["".join(fragments) for fragments in fragment_lists]
    pattern = to_pattern(
        align(induce_wrapper(*pages[::2]), induce_wrapper(*pages[1::2]))
    )
    assert "|" not in pattern and all(
        re.fullmatch(pattern, to_pattern(parse(page))) for page in pages
    )


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_articles_from_each_template(template):
    rng = random.Random(1)
    pages = dict(make_page(rng, TEMPLATES[template]) for _ in range(25))
    layout = PageLayout(induce_wrapper(*pages))
    assert [main_text(page, layout) for page in pages] == list(pages.values())


@pytest.mark.parametrize("count", [1, 2, 30])
@pytest.mark.parametrize("heading", [None, "Ingredients"])
@pytest.mark.parametrize("template", MISLEADING_TEMPLATES)
def test_misleading_names_do_not_drop_article_text(template, heading, count):
    rng = random.Random(9)
    pages = dict(
        make_misleading_page(rng, MISLEADING_TEMPLATES[template], heading)
        for _ in range(count)
    )
    layout = PageLayout(induce_wrapper(*pages))
    assert [main_text(page, layout) for page in pages] == list(pages.values())


def test_misleading_names_on_large_and_mixed_template_hosts(spark):
    rng = random.Random(10)
    templates = list(MISLEADING_TEMPLATES.values())
    hosts = (
        [*enumerate(templates)] * 300
        + [(0, templates[0])] * 4_700
        + [("mixed", template) for template in templates] * 30
    )
    rows = [
        (n, f"http://{host}.example", *make_misleading_page(rng, template))
        for n, (host, template) in enumerate(hosts)
    ]
    texts = extract_main_text(table(spark, [row[:3] for row in rows], PAGES_SCHEMA))
    assert_rows(texts, [(n, url, text) for n, url, _, text in rows])


@pytest.mark.parametrize("depth", [10, 61, 121, 3_000])
def test_distinguishes_non_semantic_containers_at_any_depth(depth):
    rng = random.Random(1)
    pages = dict(
        make_page(rng, "<div>" * depth + TEMPLATES["meaningless names"])
        for _ in range(6)
    )
    layout = PageLayout(loads(dumps(induce_wrapper(*pages))))
    assert [main_text(page, layout) for page in pages] == list(pages.values())


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<article><p> a&amp;b&nbsp;\n&#x41;&lt;p&gt; <i>c</i>d<br>e<p><p title='x>y'>f < g",
            "a&b A<p> cd e\n\nf < g",
        ),
        (
            "<article><p>see <a href=/>this</a><p><a href=/>a link</a><p>and more",
            "see this\n\na link\n\nand more",
        ),
        (
            "<article>a<hr>b<p hidden>c</p><style>p {}</style></div><svg/>d<!-- never closed <p>e",
            "a\n\nb\n\nd",
        ),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("no markup at all", "no markup at all"),
        pytest.param("<div>" * 5000 + "deep" + "<p x='" * 5000, "deep", id="hostile"),
    ],
)
def test_extracts_text_from_single_page(markup, text):
    assert (
        main_text(markup)
        == main_text(markup, PageLayout(induce_wrapper(markup)))
        == text
    )


@pytest.mark.parametrize("depth", [3, 59, 60, 61, 130, 5_000])
@pytest.mark.parametrize("frame", ["", "<form><div class='page has-sidebar'>"])
def test_removes_boilerplate_at_any_depth(depth, frame):
    body = prose(random.Random(8), 60)
    boilerplate = "<aside><div>a</div>b</aside><div class=comments><div><p>c</div>d</div><p hidden>e<footer>f</footer>"
    markup = "<div>" * depth + f"{frame}<h1>title</h1><p>{body}{boilerplate}<p>end"
    assert (
        main_text(markup)
        == main_text(markup, PageLayout(induce_wrapper(markup)))
        == f"title\n\n{body}\n\nend"
    )


def test_removes_deeply_nested_boilerplate():
    markup = (
        "<div>" * 70
        + "<p>start"
        + "<div class=reply>a" * 5_000
        + "b</div>" * 5_000
        + "<p>end"
    )
    wrapper = loads(dumps(induce_wrapper(markup, markup)))
    assert (
        to_pattern(wrapper)
        and main_text(markup)
        == main_text(markup, PageLayout(wrapper))
        == "start\n\nend"
    )


def test_pruned_wrapper_loses_no_text():
    rng = random.Random(2)
    pages = dict(make_page(rng, TEMPLATES["semantic"]) for _ in range(10))
    wrapper = prune_to_size(induce_wrapper(*pages), 15)
    assert ".*" in to_pattern(wrapper)
    assert [main_text(page, PageLayout(wrapper)) for page in pages] == list(
        pages.values()
    )


def test_infers_host_wrappers_across_partitions(spark, no_broadcast):
    rng = random.Random(3)
    hosts = [*TEMPLATES] * 16 + ["named boxes"] * 2_500
    rows = [
        (f"https://{host.replace(' ', '-')}.example/", *make_page(rng, TEMPLATES[host]))
        for host in hosts
    ]
    rows += [("http://copies.example", *make_page(rng, TEMPLATES["semantic"]))] * 5
    rows += [
        (None, "<p>no address", "no address"),
        ("", None, ""),
        ("https://table.example/", "", ""),
    ]
    rows += [
        (
            "http://long.example",
            "<article>" + "<p>many words" * 50_000,
            "\n\n".join(["many words"] * 50_000),
        )
    ]
    pages = table(
        spark,
        [(None, url, page) for url, page, _ in rows],
        PAGES_SCHEMA,
        extra="host wrapper text",
    ).repartition(8)
    assert_rows(
        extract_main_text(pages),
        [(None, url, "host", "wrapper", text) for url, _, text in rows],
    )


def test_page_specific_attributes_do_not_grow_wrapper_or_drop_text(spark):
    rng = random.Random(4)
    rows = [
        (f"http://{n}.example", *make_page(rng, template))
        for n, template in [*enumerate(TEMPLATES.values())] * 300
    ]
    pages = table(
        spark,
        [
            (n, url, add_page_specific_attributes(rng, page))
            for n, (url, page, _) in enumerate(rows)
        ],
        PAGES_SCHEMA,
    )
    wrappers = infer_wrappers(pages)
    assert_rows(
        extract_main_text(pages, wrappers),
        [(n, url, text) for n, (url, _, text) in enumerate(rows)],
    )
    assert all(
        row["pattern"].count("</") < 100 and ".*" not in row["pattern"]
        for row in records(wrappers)
    )


def test_layout_container_with_section_specific_class_is_not_boilerplate():
    rng = random.Random(5)
    templates = [
        TEMPLATES["named boxes"].replace("has-sidebar", f"has-sidebar in-{section}")
        for section in "abc"
    ]
    pages = dict(make_page(rng, template) for template in templates * 10)
    layout = PageLayout(induce_wrapper(*pages))
    assert [main_text(page, layout) for page in pages] == list(pages.values())


def make_page_with_comment_ids(rng: random.Random) -> tuple[str, str]:
    page, text = make_page(rng, TEMPLATES["meaningless names"])
    return (
        re.sub("<div>", lambda _: f"<div id=c{rng.randrange(10**5, 10**6)}>", page),
        text,
    )


def test_extracted_text_is_independent_of_host_and_template_size(spark):
    rng = random.Random(6)
    pages = [make_page_with_comment_ids(rng) for _ in range(5_000)]
    menu = (
        "<div class=c7>"
        + "".join(f"<p id=m{n}><a href=/>shelf</a></p>" for n in range(1_500))
        + "</div>"
    )
    pages_by_host = {
        "small": pages[:25],
        "large": pages,
        "wide": [(page + menu, text) for page, text in pages[:25]],
    }
    rows = [
        (n, f"http://{host}.example", *page)
        for host, host_pages in pages_by_host.items()
        for n, page in enumerate(host_pages)
    ]
    texts = extract_main_text(table(spark, [row[:3] for row in rows], PAGES_SCHEMA))
    assert_rows(texts, [(n, url, text) for n, url, _, text in rows])


def test_prunes_only_the_oversized_branch():
    rng = random.Random(7)
    pages = {
        f"<form>{page}</form>": text
        for page, text in (make_page_with_comment_ids(rng) for _ in range(25))
    }
    wrapper = prune_to_size(induce_wrapper(*pages), 100)
    assert to_pattern(wrapper).count(".*") == 1
    assert [main_text(page, PageLayout(wrapper)) for page in pages] == list(
        pages.values()
    )


def test_wrappers_are_pruned_to_max_terms(spark):
    pages = table(
        spark, [(0, "http://a.example", "<h1>a</h1><ul><li>b</ul>")], PAGES_SCHEMA
    )
    assert_rows(
        infer_wrappers(pages, max_terms=4).select("pattern"),
        [("<page><h1>#text</h1><ul>.*</ul></page>",)],
    )


def test_precomputed_wrappers_apply_to_new_pages(spark):
    training_rows = [
        (n, "http://a.example", f"<p>story {n}</p><p class=x>Thanks for reading</p>")
        for n in range(4)
    ]
    wrappers = infer_wrappers(table(spark, training_rows, PAGES_SCHEMA))
    assert_rows(
        wrappers.drop("wrapper"),
        [("a.example", "<page><p>#text</p><p x>#text</p></page>")],
    )
    new_page = "<p>news</p><p class=x>Thanks for reading</p>"
    new_rows = [(0, "http://a.example", new_page), (1, "http://b.example", new_page)]
    texts = extract_main_text(table(spark, new_rows, PAGES_SCHEMA), wrappers).drop(
        "url"
    )
    assert_rows(texts, [(0, "news"), (1, "news\n\nThanks for reading")])


@pytest.mark.parametrize(
    ("digits", "decoded"),
    [
        ("9" * 5_000, "\ufffd"),
        ("0" * 5_000 + "233", "é"),
        ("0" * 5_000, "\ufffd"),
        ("000128512", "😀"),
    ],
    ids=["huge", "padded", "zero", "nine digits"],
)
def test_decodes_character_references_of_any_length(digits, decoded):
    assert main_text(f"<p>a &#{digits}; b</p>") == f"a {decoded} b"


def test_executor_functions_unpickle_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps(
        [
            extraction._count_names,
            extraction._align_pages,
            extraction._merge_serialized_wrappers,
            main_text,
        ]
    )
    script = "import pickle, sys; sys.modules['serpsmith'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_empty_table(spark):
    assert not records(extract_main_text(table(spark, [], PAGES_SCHEMA)))


def test_job_returns_article_element_text(spark, data_dir):
    def extract_article_text(markup: str | None) -> str:
        inner_html = "".join(
            re.findall("<article>(.*)</article>", markup or "", re.DOTALL)
        )
        blocks = (
            unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)

    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in load(data_dir, "pages")
    ]
    assert_rows(
        jobs.page_main_texts(spark, data_dir), [(*row, len(row[2])) for row in expected]
    )

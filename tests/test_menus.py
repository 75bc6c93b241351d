from __future__ import annotations

import json

from serpsmith.plans import metadata, metadata_sql
from serpsmith.plans.metadata_job import JobInputs, MetadataJob
from serpsmith.settings import Shop
from serpsmith.sources.menu_files import read_menu_files
from tests.brute_force import shop
from tests.helpers import (
    assert_rows,
    column,
    make_master_row,
    records,
    run_sql,
    write_tables,
)

MENU_HTML = """
<!-- <ul id="menu-catalogo"><li><a href="/old">OLD</a></li></ul> -->
<ul id="menu-catalogo">
  <li><a href="/es/2-catalogo">TODO</a><ul><li><a href="/es/3-oculto">OCULTO</a></li></ul></li>
  <li><A HREF=' /es/10-arte '>ARTE</A>
    <ul>
      <li><a href="/es/11-pintura?a=1&amp;b=2&copy=3">PINTURA&nbsp;Y  COL·LECCIÓ</a></li>
      <li><a href=/es/12-moderno/>ARTE MODERNO</a><ul><li><a>L'ART <b>CUBISTA</b></a></li></ul></li>
      <li><a href="/es/14-artesania"><img src="x.png">ARTESANÍA</a></li>
    </ul>
    <ul><li><a href="/es/15-segunda-lista">SEGUNDA</a></li></ul>
  </li>
  <li><span><a href="/es/20-x">INDIRECTO</a></span><ul><li><a href="/es/21-y">HIJO</a></li></ul></li>
</ul>
<ul id="menu-catalogo"><li><a href="/es/30-otra">OTRA</a></li></ul>
<ul id="menu-geo">
  <li><a href="/es/geo/1-catalogo">la SELVA</a><ul><li><a href="/es/geo/2-z">Blanes</a></li></ul></li>
</ul>"""
EXPECTED_ENTRIES = [
    (1, "category", "/es/10-arte", "Arte"),
    (2, "category", "/es/11-pintura?a=1&b=2&copy=3", "Arte Pintura Y Col·lecció"),
    (3, "category", "/es/12-moderno/", "Arte Moderno"),
    (4, "category", "", "Arte Arte Moderno L'artcubista"),
    (5, "category", "/es/14-artesania", "Artesanía"),
    (6, "geo", "/es/geo/1-catalogo", "la SELVA"),
]


def test_lookup_matches_brute_force(spark, data_dir):
    assert_rows(
        metadata.menu_label_lookup(spark, data_dir), shop.load_menu_entries(data_dir)
    )


def test_templates_match_brute_force(spark, data_dir):
    entries = shop.deduplicate_entries(shop.load_menu_entries(data_dir))
    category_rows = [
        make_master_row(
            0,
            url=f"{lang} {url_key}",
            lang=lang,
            url_type="category",
            category_label="Literatura de " * (entry["entry_type"] == "geo")
            + entry["label"],
        )
        for (lang, url_key), entry in entries.items()
    ]
    # Without replies, every category falls back to its templates.
    sql = metadata_sql.GENERATED_CATEGORY_METADATA_SQL
    metadata_by_url = {
        row["url"]: row
        for row in run_sql(
            sql, "", master_urls=category_rows, model_replies=[]
        ).to_pylist()
    }
    expected = [
        entry | metadata_by_url[f"{lang} {url_key}"] | {"url_key": url_key}
        for (lang, url_key), entry in entries.items()
        if entry["label"]
    ]
    assert_rows(metadata.label_templates(spark, data_dir), expected)


def test_lookup_handles_edge_case_menus(spark, tmp_path):
    documents = [
        (1, "es", MENU_HTML),
        (2, "fr", MENU_HTML),
        (3, "ca", ""),
        (4, "ca", "<ul id=menu-geo></ul></div>"),
    ]
    menus = [dict(zip(("menu_id", "lang", "html"), row)) for row in documents]
    lookup_df = metadata.menu_label_lookup(
        spark, write_tables(tmp_path, nav_menus=menus)
    )
    assert_rows(
        lookup_df.select("entry_no", "entry_type", "url", "label"), EXPECTED_ENTRIES
    )


def test_lookup_handles_nesting_beyond_recursion_limit(spark, tmp_path):
    html = '<ul id="menu-catalogo">' + "<li><a>A</a><ul><li><a>B</a><ul>" * 600
    input_dir = write_tables(
        tmp_path, nav_menus=[{"menu_id": 1, "lang": "es", "html": html}]
    )
    labels = column(metadata.menu_label_lookup(spark, input_dir), "label", "entry_no")
    assert labels[-1] == " ".join("AB" * 600)


def test_lookup_from_menu_files_logs_missing_list_and_language(spark, tmp_path, caplog):
    (tmp_path / "menu_es.html").write_text(
        MENU_HTML.replace("menu-geo", "other"), encoding="utf-8"
    )
    inputs = JobInputs(menus=read_menu_files(spark, str(tmp_path)))
    job = MetadataJob(spark, str(tmp_path / "work"), inputs, Shop())
    job.build_lookup()
    assert [row["label"] for row in records(job.lookup.read(["es"]))] == [
        row[3] for row in EXPECTED_ENTRIES[:-1]
    ]
    assert job.lookup.read(["ca"]).isEmpty()
    assert "1 menus have no list with id menu-geo" in caplog.text
    assert "no menu for language ca" in caplog.text

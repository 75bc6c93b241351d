"""Convert proposals in the master table into catalog updates.

The CMS is modeled as a table. The input is a snapshot of its resources, including the HTTP status of a
GET and a PUT for each, and the output is a change set for a loader. No network requests are made.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.functions import urls
from serpsmith.functions.resource_xml import get_translation, with_translations
from serpsmith.functions.text import recode
from serpsmith.operators.catalog import language_id, parse_resource_fields
from serpsmith.operators.master import has_proposal, replace_rows
from serpsmith.operators.pruning import filter_by_keys
from serpsmith.operators.skew import join_lookup
from serpsmith.operators.validation import validation_notes
from serpsmith.settings import Shop
from serpsmith.sources.schemas import MASTER_COLUMNS
from serpsmith.sources.sizes import can_broadcast
from serpsmith.workspace import materialize

PREVIEW_LENGTH = 40

_RESOURCE_KEY = ["resource_type", "resource_id"]
_METADATA_FIELDS = ("meta_title", "meta_description")
_IS_ACCEPTED_SQL = "coalesce(put_status IN (200, 201), false)"
# Maps each failure outcome to the resulting row status and the error log message.
_FAILURE_REASONS = {
    "geo_skipped": (
        "write_skipped_geo",
        "place pages have no resource and are edited by hand",
    ),
    "unhandled_type": ("pending", "this page type cannot be published"),
    "no_id": ("pending", "the URL names no resource"),
    "get_failed": ("write_error", "the resource could not be read"),
    "no_title_field": ("write_error", "the resource has no meta_title"),
    "no_description_field": ("write_error", "the resource has no meta_description"),
    "put_failed": ("write_error", "the update was not accepted"),
}


def needs_publishing(shop: Shop) -> Column:
    """Match pending proposals. Rows that were written or had a write error are never resent."""
    is_pending = has_proposal() & (F.col("status") == "pending")
    return (
        is_pending & (validation_notes(shop) == "")
        if shop.publish_valid_only
        else is_pending
    )


def build_slug_lookup(resources: DataFrame) -> DataFrame:
    """Map each slug to the ID of its oldest CMS page.

    The result is materialized because Spark would otherwise estimate it as nearly the size of the catalog.
    """
    cms_pages = resources.filter("resource_type = 'cms'")
    return materialize(
        cms_pages.groupBy("slug").agg(F.min("resource_id").alias("id_by_slug")), "slugs"
    )


def resolve_publish_targets(
    df: DataFrame,
    resources: DataFrame,
    shop: Shop,
    slug_lookup: DataFrame | None = None,
) -> DataFrame:
    """Add the target ``lang_id`` and ``resource_id`` to master rows.

    A CMS page whose URL has no ID resolves to the oldest page with the same slug. For repeated calls,
    pass the result of :func:`build_slug_lookup` as ``slug_lookup`` to avoid rebuilding it.
    """
    path = urls.url_path("url")
    targets = df.select(
        "*",
        language_id("lang", shop).alias("lang_id"),
        urls.resource_id(path, F.col("url_type")).alias("resource_id"),
    )
    slug_lookup = build_slug_lookup(resources) if slug_lookup is None else slug_lookup

    def fill_ids_from_slugs(pages: DataFrame) -> DataFrame:
        with_slug = pages.withColumn(
            "slug", F.when(F.col("url_type") == "cms", urls.extract_slug(path))
        )
        return (
            join_lookup(with_slug, slug_lookup, ["slug"], "left", spread_by=["seq"])
            .withColumn("resource_id", F.coalesce("resource_id", "id_by_slug"))
            .select(*pages.columns)
        )

    if can_broadcast(slug_lookup):
        return fill_ids_from_slugs(targets.filter("url_type IS NOT NULL"))
    # Join only CMS pages so that the other page types skip the shuffle.
    return targets.filter("url_type != 'cms'").unionByName(
        fill_ids_from_slugs(targets.filter("url_type = 'cms'"))
    )


def plan_publication(
    master: DataFrame,
    resources: DataFrame,
    shop: Shop,
    slug_lookup: DataFrame | None = None,
) -> DataFrame:
    """Build the dry-run plan: each resolved proposal with an ``outcome``, plus previews if it is ``ok``.

    A category passes even if it lacks a field; the value for that field is then dropped. Targets are resolved
    once and materialized, and only the resources they reference are parsed.
    """
    pending = master.filter(needs_publishing(shop)).select(*MASTER_COLUMNS)
    targets = materialize(
        resolve_publish_targets(pending, resources, shop, slug_lookup), "routed"
    )
    targets = targets.withColumn("resource_type", F.col("url_type"))
    target_resources = filter_by_keys(resources, targets.select(*_RESOURCE_KEY))
    resource_checks = target_resources.withColumn(
        "fields", parse_resource_fields(_METADATA_FIELDS)
    ).selectExpr(
        *_RESOURCE_KEY,
        "put_status",
        "fields IS NOT NULL AS readable",
        "fields.meta_title IS NOT NULL OR resource_type = 'category' AS takes_title",
        "fields.meta_description IS NOT NULL OR resource_type = 'category' AS takes_description",
    )
    outcome_sql = """CASE
        WHEN url_type = 'geo' THEN 'geo_skipped'
        WHEN url_type NOT IN ('product', 'category', 'cms') THEN 'unhandled_type'
        WHEN resource_id IS NULL THEN 'no_id'
        WHEN readable IS NOT TRUE THEN 'get_failed'
        WHEN new_title != '' AND NOT takes_title THEN 'no_title_field'
        WHEN new_meta != '' AND NOT takes_description THEN 'no_description_field'
        ELSE 'ok' END"""
    return (
        join_lookup(targets, resource_checks, _RESOURCE_KEY, "left", spread_by=["seq"])
        .withColumn("outcome", F.expr(outcome_sql))
        .selectExpr(
            *MASTER_COLUMNS,
            "lang_id",
            "resource_id",
            "put_status",
            "outcome",
            f"if(outcome = 'ok', left(new_title, {PREVIEW_LENGTH}), NULL) AS title_preview",
            f"if(outcome = 'ok', left(new_meta, {PREVIEW_LENGTH}), NULL) AS meta_preview",
        )
    )


def apply_put_responses(plan: DataFrame) -> DataFrame:
    """Convert the plan into live-run results by marking updates rejected by the CMS as ``put_failed``."""
    outcome_sql = (
        f"if(outcome = 'ok' AND NOT {_IS_ACCEPTED_SQL}, 'put_failed', outcome)"
    )
    return plan.withColumn("outcome", F.expr(outcome_sql))


def reconcile_status(master: DataFrame, results: DataFrame, shop: Shop) -> DataFrame:
    """Update ``status`` in the master table with the live-run results from :func:`apply_put_responses`."""
    status_by_outcome = {
        outcome: status for outcome, (status, _) in _FAILURE_REASONS.items()
    }
    updated = results.withColumn(
        "status", recode("outcome", status_by_outcome, "written")
    )
    return replace_rows(
        master, needs_publishing(shop), updated.select(*MASTER_COLUMNS, "outcome")
    )


def build_success_log(results: DataFrame, live: bool) -> DataFrame:
    """Return the successful rows with their HTTP status (live run) or a preview (dry run)."""
    result = (
        F.format_string("HTTP %d", "put_status")
        if live
        else F.format_string(
            'would set title "%s", description "%s"', "title_preview", "meta_preview"
        )
    )
    return results.filter("outcome = 'ok'").select(
        "url", "url_type", result.alias("result")
    )


def build_error_log(results: DataFrame) -> DataFrame:
    """Return the failed and skipped rows with their outcome and error message."""
    messages = {
        outcome: f"{outcome}: {message}"
        for outcome, (_, message) in _FAILURE_REASONS.items()
    }
    error = recode("outcome", messages).alias("error")
    return results.filter("outcome != 'ok'").select("url", "url_type", error)


def build_change_set(plan: DataFrame) -> DataFrame:
    """Aggregate the plan's ``ok`` rows into one change per resource and language.

    If several URLs have the same target, each field takes the last non-empty value by ``seq``.
    """
    return (
        plan.filter("outcome = 'ok'")
        .groupBy(F.col("url_type").alias("resource_type"), "resource_id", "lang_id")
        .agg(*_latest_draft_aggregates(), F.count("*").alias("url_count"))
    )


def merge_change_sets(change_sets: Sequence[DataFrame]) -> DataFrame:
    """Merge change sets into one that is equivalent to applying them in order."""
    sequenced = (
        changes.withColumn("seq", F.lit(seq)) for seq, changes in enumerate(change_sets)
    )
    return (
        reduce(DataFrame.unionByName, sequenced)
        .groupBy(*_RESOURCE_KEY, "lang_id")
        .agg(*_latest_draft_aggregates())
    )


def apply_changes(resources: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the full catalog with the changes applied to the bodies of resources that accept updates."""
    # The collected list is bounded: each resource has at most two updates per shop language.
    updates = (
        changes.selectExpr(
            *_RESOURCE_KEY,
            "lang_id",
            "stack(2, 'meta_title', new_title, 'meta_description', new_meta) AS (field_name, text)",
        )
        .filter("text != ''")
        .groupBy(*_RESOURCE_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(field_name, lang_id, text))) AS updates"
            )
        )
    )
    body_to_patch = F.expr(
        f"if(updates IS NOT NULL AND get_status = 200 AND {_IS_ACCEPTED_SQL}, body, NULL)"
    )
    return (
        resources.join(updates, _RESOURCE_KEY, "left")
        .withColumn(
            "body",
            F.coalesce(with_translations(body_to_patch, F.col("updates")), "body"),
        )
        .select(*resources.columns)
    )


def extract_metadata_texts(resources: DataFrame) -> DataFrame:
    """Extract the title and description of every readable resource, one row per field and language."""
    return (
        resources.withColumn("fields", parse_resource_fields(_METADATA_FIELDS))
        .selectExpr(
            *_RESOURCE_KEY,
            """stack(2, 'meta_title', fields.meta_title,
                        'meta_description', fields.meta_description) AS (field_name, entries)""",
        )
        .withColumn(
            "lang_id", F.expr("explode(array_distinct(array_compact(entries.lang_id)))")
        )
        .selectExpr(
            *_RESOURCE_KEY,
            "field_name",
            "lang_id",
            "filter(entries, entry -> entry.lang_id = lang_id)[0].text AS field_text",
        )
    )


def compare_catalogs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each metadata text in ``after`` as ``inserted``, ``updated`` or ``kept`` relative to ``before``."""
    join_keys = [*_RESOURCE_KEY, "field_name", "lang_id"]
    previous_texts = extract_metadata_texts(before).withColumnRenamed(
        "field_text", "earlier_text"
    )
    return (
        extract_metadata_texts(after)
        .join(previous_texts, join_keys, "left")
        .selectExpr(
            *join_keys,
            "field_text",
            """CASE WHEN earlier_text IS NULL THEN 'inserted'
                    WHEN earlier_text != field_text THEN 'updated'
                    ELSE 'kept' END AS change_kind""",
        )
    )


def add_catalog_texts(targets: DataFrame, resources: DataFrame) -> DataFrame:
    """Look up ``catalog_title`` and ``catalog_meta`` for each row's target resource and language."""
    targets = targets.withColumn("resource_type", F.col("url_type"))
    target_resources = filter_by_keys(resources, targets.select(*_RESOURCE_KEY))
    parsed = target_resources.select(
        *_RESOURCE_KEY, parse_resource_fields(_METADATA_FIELDS).alias("fields")
    )
    texts = [
        get_translation(f"fields.{field}", F.col("lang_id"))
        for field in _METADATA_FIELDS
    ]
    joined = join_lookup(targets, parsed, _RESOURCE_KEY, "left", spread_by=["url"])
    return joined.withColumns(dict(zip(("catalog_title", "catalog_meta"), texts))).drop(
        "fields", "resource_type"
    )


def _latest_draft_aggregates() -> list[Column]:
    return [
        F.expr(
            f"coalesce(max_by({draft_col}, if({draft_col} != '', seq, NULL)), '') AS {draft_col}"
        )
        for draft_col in ("new_title", "new_meta")
    ]

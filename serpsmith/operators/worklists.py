"""Worklists of the rows that each stage of the metadata job would process in the current master table."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serpsmith.functions.issues import DESCRIPTION_ISSUES, TITLE_ISSUES, has_issue
from serpsmith.operators import catalog, publishing, repair, replies
from serpsmith.operators.master import has_proposal
from serpsmith.settings import Shop


def filter_by_issue(master: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return the rows whose issue list has an exact match for any of ``codes``, ignoring padding added by editors."""
    _validate_names(codes, TITLE_ISSUES + DESCRIPTION_ISSUES)
    return master.filter(has_issue(*codes) if codes else F.lit(False))


def build_worklist(
    master: DataFrame, shop: Shop, stages: Sequence[str] = ()
) -> DataFrame:
    """Return one row per master row and ``stage`` it qualifies for. Checks all stages if ``stages`` is empty."""
    conditions = {
        "backfill": catalog.needs_backfill(),
        "title_repair": repair.needs_title_repair(),
        "description_repair": repair.needs_description_repair(),
        "title_generation": replies.needs_generated_title(),
        "description_fill": repair.needs_description(),
        "category_generation": replies.needs_generated_pair(shop),
        "validation": has_proposal(),
        "publish": publishing.needs_publishing(shop),
    }
    _validate_names(stages, conditions)
    matched_stages = F.array(
        *(
            F.when(conditions[stage], stage)
            for stage in dict.fromkeys(stages or conditions)
        )
    )
    return master.withColumn("stage", F.explode(F.array_compact(matched_stages)))


def _validate_names(names: Sequence[str], valid_names: Collection[str]) -> None:
    """Raise ``ValueError`` for unknown names, since a typo would otherwise look like an empty worklist."""
    if unknown := [name for name in names if name not in valid_names]:
        raise ValueError(
            f"{', '.join(unknown)}: expected one of {', '.join(valid_names)}"
        )

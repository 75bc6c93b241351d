"""Compares each page's search query keywords with the words in its title and description."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serpsmith.functions.words import distinct_words
from serpsmith.operators.ordering import top_k_per_group
from serpsmith.operators.skew import join_lookup
from serpsmith.workspace import materialize, release_materialized

MIN_KEYWORD_LENGTH = 4


def find_keyword_gaps(metadata: DataFrame, search_facts: DataFrame) -> DataFrame:
    """Compute keyword coverage per page, weighted by impressions.

    Impressions are summed for all queries with keywords, for those covered by the title, and for those
    covered by the title and description combined. ``missing_keyword`` is the keyword with the most
    impressions that appears in neither field.
    """
    keywords = F.filter(
        distinct_words("search_query"),
        lambda word: F.length(word) >= MIN_KEYWORD_LENGTH,
    )
    queries = materialize(
        search_facts.filter("impressions > 0 AND search_query IS NOT NULL")
        .groupBy("url", "search_query")
        .agg(F.sum("impressions").alias("impressions"))
        .select("url", "impressions", keywords.alias("keywords")),
        "queries",
    )
    tokens = metadata.select(
        "url",
        *(
            distinct_words(field).alias(field)
            for field in ("title", "meta_description")
        ),
    )
    query_coverage = materialize(
        join_lookup(
            queries.filter("size(keywords) > 0"),
            tokens,
            ["url"],
            "inner",
            spread_by=["keywords"],
        ).selectExpr(
            "url",
            "impressions",
            "size(array_except(keywords, title)) = 0 AS in_title",
            "array_except(keywords, concat(title, meta_description)) AS missing",
        ),
        "keywords",
    )
    release_materialized(queries)

    totals = query_coverage.groupBy("url").agg(
        F.expr("sum(impressions) AS impressions"),
        F.expr("sum(if(in_title, impressions, 0)) AS title_impressions"),
        F.expr("sum(if(size(missing) = 0, impressions, 0)) AS covered_impressions"),
    )
    missing_keywords = (
        query_coverage.withColumn("missing_keyword", F.explode("missing"))
        .groupBy("url", "missing_keyword")
        .agg(F.sum("impressions").alias("missing_impressions"))
    )
    top_missing = top_k_per_group(
        missing_keywords, ["url"], [F.desc("missing_impressions"), "missing_keyword"], 1
    )
    return totals.join(top_missing.drop("rank_no"), "url", "left")

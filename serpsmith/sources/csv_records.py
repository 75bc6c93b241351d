"""Find record boundaries in multiline CSV files that are too large for a single task.

A task that starts mid-file cannot tell whether it is inside a quoted field, so every line is evaluated for both cases:
``from_outside`` and ``from_inside`` indicate whether the line ends inside a quoted field, given that it starts outside
or inside one. These flags are accumulated within each *chunk* of lines and then across the chunks of each file, which
gives each chunk's actual start state and record offset. Only one summary row per chunk is shuffled by file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from serpsmith.sources import filesystem
from serpsmith.workspace import materialize

LINES_PER_CHUNK = 10_000

_CHUNK = ["file", "chunk"]
_QUOTED_TEXT = '(?:[^"]++|"")*+'
# Only a leading quote opens a quoted field, so an inch mark in an unquoted title is treated as a literal.
_CELL = f'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_ENDS_INSIDE = rf'\A(?:{_CELL},)*+"{_QUOTED_TEXT}\z'


def split_records(
    spark: SparkSession, files: Sequence[str], line_end: str
) -> DataFrame:
    """Return each raw ``record`` with its ``file`` and its contiguous, 0-based ``number`` within that file.

    Empty lines between records are skipped. An unclosed quote consumes the rest of its file. Files are read
    eagerly, and invalid UTF-8 raises an error.
    """
    chunk_window = Window.partitionBy(*_CHUNK).orderBy("serial")
    # Splits and generated IDs can differ between scans, so materialize the lines before reading them twice.
    lines = _accumulate_quote_state(
        materialize(_classify_lines(spark, files, line_end), "csv-lines"), chunk_window
    )
    prior_record_count = F.count_if(F.col("filled") & ~F.col("ends_inside")).over(
        _cumulative_window(chunk_window, -1)
    )
    numbered_lines = (
        # Keep the lines' partitioning. Broadcasting them to the chunk summaries would leave one task per file.
        lines.join(_compute_chunk_start_states(lines).hint("shuffle_hash"), _CHUNK)
        .withColumn(
            "ends_inside", F.expr("if(starts_inside, from_inside, from_outside)")
        )
        .withColumn(
            "continues",
            F.coalesce(F.lag("ends_inside").over(chunk_window), "starts_inside"),
        )
        .withColumn("number", F.col("records_before") + prior_record_count)
    )
    is_fragment = F.col("continues") | F.col("ends_inside")
    fragments = F.sort_array(F.collect_list(F.struct("chunk", "serial", "line")))
    multiline_records = (
        numbered_lines.filter(is_fragment)
        .groupBy("file", "number")
        .agg(F.array_join(fragments["line"], line_end))
    )
    return (
        numbered_lines.filter(~is_fragment & F.col("filled"))
        .selectExpr("file", "number", "line AS record")
        .union(multiline_records)
    )


def _classify_lines(
    spark: SparkSession, files: Sequence[str], line_end: str
) -> DataFrame:
    lines = spark.read.text(
        list(map(filesystem.literal, files)), lineSep=line_end
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS serial",
        "validate_utf8(value) AS line",
    )
    return lines.select(
        "file",
        F.expr(f"struct(split_start, serial div {LINES_PER_CHUNK} AS place) AS chunk"),
        "serial",
        "line",
        F.expr("line != '' AS filled"),
        F.col("line").rlike(_ENDS_INSIDE).alias("from_outside"),
        F.concat(F.lit('"'), "line").rlike(_ENDS_INSIDE).alias("from_inside"),
    )


def _accumulate_quote_state(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each step's two quote-state flags with the cumulative result of all steps up to and including it.

    A step preserves the state, toggles it, or sets it unconditionally. The result is therefore the last state
    that was set (or the initial state), flipped once for each toggle since then.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    toggle_parity = F.col("turned")
    running_window = _cumulative_window(window, 0)
    last_set_state = F.last(
        F.when(from_outside == from_inside, from_outside != toggle_parity),
        ignorenulls=True,
    ).over(running_window)
    initial_states = {"from_outside": False, "from_inside": True}
    return (
        steps.withColumn(
            "turned",
            F.count_if(from_outside & ~from_inside).over(running_window) % 2 == 1,
        )
        .withColumns(
            {
                name: F.coalesce(last_set_state, F.lit(state)) != toggle_parity
                for name, state in initial_states.items()
            }
        )
        .drop("turned")
    )


def _compute_chunk_start_states(lines: DataFrame) -> DataFrame:
    """Compute each chunk's quote state (``starts_inside``) and offset (``records_before``) without reading line text."""
    file_window = Window.partitionBy("file").orderBy("chunk")
    chunks = lines.groupBy(*_CHUNK).agg(
        F.expr("count_if(filled AND NOT from_outside) AS ends_from_outside"),
        F.expr("count_if(filled AND NOT from_inside) AS ends_from_inside"),
        F.expr("max_by(from_outside, serial) AS from_outside"),
        F.expr("max_by(from_inside, serial) AS from_inside"),
    )
    record_count = F.expr("if(starts_inside, ends_from_inside, ends_from_outside)")
    return (
        _accumulate_quote_state(chunks, file_window)
        .withColumn("starts_inside", F.lag("from_outside", 1, False).over(file_window))
        .select(
            *_CHUNK,
            "starts_inside",
            F.zeroifnull(
                F.sum(record_count).over(_cumulative_window(file_window, -1))
            ).alias("records_before"),
        )
    )


def _cumulative_window(window: WindowSpec, last: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, last)

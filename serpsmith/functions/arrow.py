"""Runs small per-value Python helpers over Arrow batches, for what no built-in function does."""

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

import serpsmith.functions

# The helpers travel with their tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(serpsmith.functions)

# A worker needs a few times its batch, and keeps that memory from one task to the next.
BATCH_BYTES = 4 << 20
# Results take many times the room as Python objects, so they are packed into Arrow after this many rows.
ROWS_PER_SLICE = 64

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_batch_size(spark: SparkSession) -> None:
    """Have the session send Python ``BATCH_BYTES`` at a time, unless it has been given a limit of its own.

    The setting stays, since Spark reads it only when a result is computed. A larger row still arrives whole.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def apply_rowwise_udf(
    helper: Callable[..., object], result: pa.DataType, *columns: Column | str
) -> Column:
    """``helper`` applied to each row's values. A null first argument gives null without a call.

    Arguments become Python objects one row at a time, however large the batch is.
    """

    def call(*row: pa.Scalar) -> object:
        return helper(*(value.as_py() for value in row)) if row[0].is_valid else None

    def apply(*batches: pa.Array) -> pa.Array:
        packed = [pa.array([], result)]
        for start in range(0, len(batches[0]), ROWS_PER_SLICE):
            arguments = [batch.slice(start, ROWS_PER_SLICE) for batch in batches]
            packed.append(pa.array(list(map(call, *arguments)), result))
        return pa.concat_arrays(packed)

    # Query plans then show which helper runs.
    apply.__name__ = getattr(helper, "func", helper).__name__.lstrip("_")
    return F.arrow_udf(apply, from_arrow_type(result))(*columns)

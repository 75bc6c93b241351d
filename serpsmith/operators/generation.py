"""Sends unanswered requests to a user-supplied language model from the executors.

Calls are billed and non-deterministic, so each reply is persisted under its prompt hash before it
is used. Pages with the same prompt share one call, and a restarted run sends only the requests
that are missing from the store.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise
from operator import or_

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serpsmith.operators.ordering import latest_per_key
from serpsmith.operators.prompts import pair_requests, title_requests
from serpsmith.operators.replies import (
    PAIR_TASK,
    TITLE_TASK,
    needs_generated_pair,
    needs_generated_title,
)
from serpsmith.operators.skew import join_lookup
from serpsmith.settings import Shop
from serpsmith.sources.appended import AppendedTable
from serpsmith.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

log = logging.getLogger(__name__)

STORE_SCHEMA = "request_key string, reply_text string, error_text string"
_AFTER_ALL_DIGESTS = "g"
_REQUESTS = {TITLE_TASK: title_requests, PAIR_TASK: pair_requests}


@dataclass(frozen=True)
class LanguageModel:
    """A language model client with its rate limit, concurrency and retry settings.

    ``complete(prompt, max_tokens, request_key)`` returns the reply or raises. Spark retries a task
    when its executor is lost, so pass ``request_key`` to the service as an idempotency key. Without one,
    at most the calls since the last save are repeated. Replies are saved in batches sized to the number of
    calls the rate limit allows in ``seconds_per_save``. With ``retry_failed``, calls that failed in an
    earlier run, e.g. during an outage, are retried. Successful calls are never retried.
    """

    complete: Callable[[str, int, str], str]
    calls_per_second: float = 10.0
    concurrent_calls: int = 4
    seconds_per_save: float = 300.0
    retry_failed: bool = False


def generate_replies(
    master: DataFrame,
    existing_replies: DataFrame,
    tasks: Sequence[str],
    model: LanguageModel,
    store_path: str,
    shop: Shop,
) -> DataFrame:
    """Generate replies to the requests for ``tasks`` that ``existing_replies`` does not answer.

    Pages whose first reply fails or is invalid are retried once. A call that raises is stored with
    its error and affects only its own pages. ``store_path`` is an append-only Parquet directory. The
    result has the same columns as ``existing_replies`` and higher IDs, so it can be appended to it.
    """
    reply_store = AppendedTable(master.sparkSession, store_path, STORE_SCHEMA)
    new_replies, last_id = (
        existing_replies.limit(0),
        existing_replies.agg(F.zeroifnull(F.max("reply_id"))).first()[0],
    )
    task_filters = {
        TITLE_TASK: needs_generated_title(),
        PAIR_TASK: needs_generated_pair(shop),
    }
    pages = materialize(
        master.filter(reduce(or_, (task_filters[task] for task in tasks))), "prompted"
    )
    for attempt in (1, 2):
        task_requests = [
            _REQUESTS[task](
                pages, existing_replies.union(new_replies), shop
            ).withColumn("task", F.lit(task))
            for task in tasks
        ]
        requests = materialize(
            reduce(DataFrame.union, task_requests)
            .filter(f"attempt = {attempt} AND NOT answered")
            .withColumn("request_key", F.sha2("prompt", 256)),
            "requests",
        )
        _call_model_and_store(
            requests.select("request_key", "prompt", "max_tokens"), model, reply_store
        )
        stored_replies = latest_per_key(
            reply_store.read(), ["request_key"], ["reply_text", "error_text"]
        )
        attempt_replies, metrics = materialize_with_metrics(
            join_lookup(
                requests, stored_replies, ["request_key"], "inner", spread_by=["url"]
            )
            .withColumn("reply_id", F.monotonically_increasing_id() + last_id + 1)
            .select(*existing_replies.columns),
            "replies",
            last_id=F.max("reply_id"),
        )
        release_materialized(requests)
        new_replies, last_id = (
            new_replies.union(attempt_replies),
            metrics["last_id"] or last_id,
        )
    release_materialized(pages)
    return new_replies


def _call_model_and_store(
    requests: DataFrame, model: LanguageModel, store: AppendedTable
) -> None:
    completed = (
        store.read().filter("error_text IS NULL")
        if model.retry_failed
        else store.read()
    )
    pending = requests.distinct().join(completed, "request_key", "left_anti")
    pending, metrics = materialize_with_metrics(
        pending.orderBy("request_key"), "calls", calls=F.count("*")
    )
    num_batches = math.ceil(
        metrics["calls"] / max(1, model.calls_per_second * model.seconds_per_save)
    )
    log.info(
        "Asking the model %d times, saving %d times", metrics["calls"], num_batches
    )
    # Hashes are uniform, so equal key ranges give similar batch sizes. Each batch scans only its own range.
    boundaries = (f"{i * 16**8 // num_batches:08x}" for i in range(num_batches))
    for lower_bound, upper_bound in pairwise(chain(boundaries, [_AFTER_ALL_DIGESTS])):
        batch = pending.filter(
            (F.col("request_key") >= lower_bound) & (F.col("request_key") < upper_bound)
        )
        partitioned = batch.repartition(model.concurrent_calls, "request_key")
        store.append(partitioned.mapInPandas(_paced_caller(model), STORE_SCHEMA))
    release_materialized(pending)


def _paced_caller(
    model: LanguageModel,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Return a ``mapInPandas`` function that throttles calls to keep all tasks within the shared rate limit."""
    complete = model.complete
    interval = model.concurrent_calls / model.calls_per_second

    def call_model(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_call_time = time.monotonic()
        for batch in batches:
            results = []
            for request in batch.itertuples():
                time.sleep(max(0.0, last_call_time + interval - time.monotonic()))
                last_call_time = time.monotonic()
                try:
                    reply = complete(
                        request.prompt, request.max_tokens, request.request_key
                    )
                    # Round-trip through UTF-8 here so that an unserializable reply fails only its own row.
                    results.append((request.request_key, reply.encode().decode(), None))
                except Exception as error:
                    results.append((request.request_key, None, repr(error)))
            yield pd.DataFrame(
                results, columns=["request_key", "reply_text", "error_text"]
            )

    return call_model

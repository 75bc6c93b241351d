"""Identifies a text's language by cross-parsing (Ziv and Merhav, 1993).

The text is split greedily into the longest phrases that occur in a language's training sample, which the sample's
suffix automaton finds in one transition per byte. Encoding a phrase costs about log2(sample size) bits, so the phrase
count times that cost estimates the cross-entropy. The language that needs the fewest bits is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serpsmith.llm.batches import byte_lengths, lengths_to_offsets, slice_by_size
from serpsmith.operators.ordering import top_k_per_group

UNDETERMINED = "und"
# Random letters and unknown scripts take more bits as phrases than as bytes, and score 0. Prose scores about 0.6.
MIN_SCORE = 0.1
# Limits on what is collected and broadcast. Exceeding them raises an error instead of truncating the model.
MAX_LANGUAGES = 400
MAX_MODEL_BYTES = 1 << 30

# Texts are parsed in vectorised lanes of this many bytes, each after a warm-up. Neither size affects phrase counts.
LANE_BYTES = 512
_WARMUP_BYTES = 64
_BATCH_BYTES = 4 << 20
_LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)

# Per language: the byte-to-symbol map, the transition table indexed by state and symbol, and the bits per phrase.
Automaton = tuple[np.ndarray, np.ndarray, float]
LanguageModel = dict[str, Automaton]


def train_language_model(
    labelled: DataFrame, rows_per_language: int = 200, bytes_per_language: int = 32_000
) -> LanguageModel:
    """Train one automaton per value of ``lang`` on a bounded sample of ``text``.

    Up to ``rows_per_language`` rows are sampled by hash from the whole table. They are concatenated shortest first, to
    fit as many as possible, and truncated at ``bytes_per_language``. Rows with a null or ``und`` language or without a
    letter are ignored, and duplicates count once. An empty table produces an empty model.
    """
    eligible = labelled.filter((F.col("lang") != UNDETERMINED) & _has_letter()).select(
        "lang",
        F.xxhash64("text").alias("draw"),
        F.left("text", F.lit(bytes_per_language)).alias("text"),
    )
    # Sample one row per hash bucket, which spreads even the most common language over many groups and avoids skew.
    bucketed = eligible.withColumn("lot", F.pmod("draw", F.lit(rows_per_language)))
    preceding_window = (
        Window.partitionBy("lang")
        .orderBy(F.length("text"), "draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    samples = (
        top_k_per_group(bucketed, ["lang", "lot"], ["draw"], 1)
        .select(
            "lang",
            F.zeroifnull(F.sum(F.octet_length("text")).over(preceding_window)).alias(
                "offset"
            ),
            "text",
        )
        .filter(F.col("offset") < bytes_per_language)
        .groupBy("lang")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(offset, text))).text, ' ')"
            )
        )
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(samples) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    model = {}
    for lang, text in sorted(samples):
        model[lang] = build_automaton(normalise_text(text)[:bytes_per_language])
        if sum(table.nbytes for _, table, _ in model.values()) > MAX_MODEL_BYTES:
            raise ValueError(
                "The model is too large to broadcast: lower bytes_per_language"
            )
    return model


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed only from each row's ``text``.

    The score, from 0 to 1, is the fraction of bits saved by encoding the text as phrases of the predicted language, so
    it does not drop when two languages are similar. Ties go to the first language in sorted order. A text that is null
    or has no letter gets ``und`` with score 0, as does every text if the model is empty. Texts are never truncated and
    duplicate rows are preserved. Existing columns with the same names are replaced. Empty input returns no rows.
    """
    prediction = _predict_language(documents.sparkSession, model)
    return documents.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Filter to rows predicted as one of ``languages`` (any by default) with a score of at least ``min_score``.

    An empty model cannot make predictions, so in that case only texts without a letter are dropped.
    """
    if not model:
        return documents.filter(_has_letter())
    prediction = _predict_language(documents.sparkSession, model)
    return documents.filter(
        prediction["lang"].isin(list(languages or model))
        & (prediction["score"] >= min_score)
    )


def normalise_text(text: str) -> bytes:
    """Lowercase the text, encode it as UTF-8 and collapse each run of non-letter ASCII characters to one space."""
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY_TABLE).split())


def build_automaton(sample: bytes) -> Automaton:
    """Build the sample's suffix automaton as a dense table in which every transition is defined.

    A symbol that cannot extend the current phrase leads to the state with the same index as the symbol, which marks
    the start of a new phrase with that symbol. Symbol 0 represents all bytes missing from the sample.
    """
    alphabet = sorted(set(sample))
    num_symbols = len(alphabet) + 1
    symbols = np.zeros(256, np.uint8)
    symbols[alphabet] = range(1, num_symbols)
    transitions = _build_suffix_transitions(sample.translate(symbols.tobytes()))
    restart_transitions = [
        {},
        *(transitions[transitions[0][symbol]] for symbol in range(1, num_symbols)),
    ]
    table = np.tile(
        np.arange(
            num_symbols, dtype=np.min_scalar_type(num_symbols + len(transitions))
        ),
        (num_symbols + len(transitions), 1),
    )
    for state, edges in enumerate(restart_transitions + transitions):
        for symbol, target in edges.items():
            table[state, symbol] = num_symbols + target
    return symbols, table, math.log2(len(sample) + 256)


def count_phrases(texts: Sequence[bytes], automata: Sequence[Automaton]) -> np.ndarray:
    """Count the longest-match phrases of each normalised text (rows) under each automaton (columns).

    Two parses of the same bytes quickly reach a common phrase boundary and agree from there on. A warm-up over the end
    of the previous lane therefore almost always predicts a lane's start state. Mispredicted lanes are parsed again.
    """
    # Samples never contain a zero byte, so each padding byte counts as one phrase and resets to state 0.
    padding = np.array([LANE_BYTES - len(text) % LANE_BYTES for text in texts])
    lane_offsets = lengths_to_offsets(
        np.array([len(text) // LANE_BYTES + 1 for text in texts])
    )
    padded = b"".join(
        text + bytes(pad_length) for text, pad_length in zip(texts, padding.tolist())
    )
    lanes = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES)
    columns = np.ascontiguousarray(lanes.T)
    counts = []
    for symbols, table, _ in automata:
        predicted_states, _ = _parse_lanes(
            columns[-_WARMUP_BYTES:], np.zeros(len(lanes), table.dtype), symbols, table
        )
        end_states, phrase_counts = _parse_lanes(
            columns, np.roll(predicted_states, 1), symbols, table
        )
        for lane in np.flatnonzero(end_states != predicted_states).tolist():
            while end_states[lane] != predicted_states[lane]:
                predicted_states[lane], state, lane = (
                    end_states[lane],
                    int(end_states[lane]),
                    lane + 1,
                )
                end_states[lane], phrase_counts[lane] = _parse_lane(
                    symbols[lanes[lane]].tobytes(), state, table
                )
        counts.append(
            np.diff(lengths_to_offsets(phrase_counts)[lane_offsets]) - padding
        )
    return np.stack(counts, axis=1)


def _parse_lanes(
    columns: np.ndarray, states: np.ndarray, symbols: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each lane's end state and the number of phrases that start in it."""
    num_symbols = table.shape[1]
    phrase_counts = np.zeros(len(states), np.int16)
    for column in columns:
        states = table.take(states * np.intp(num_symbols) + symbols.take(column))
        phrase_counts += states < num_symbols
    return states, phrase_counts


def _parse_lane(lane: bytes, state: int, table: np.ndarray) -> tuple[int, int]:
    num_symbols = table.shape[1]
    flat_table = memoryview(table.ravel())
    phrase_count = 0
    for symbol in lane:
        state = flat_table[state * num_symbols + symbol]
        phrase_count += state < num_symbols
    return state, phrase_count


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    if not model:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    broadcast_model = spark.sparkContext.broadcast(model)

    def cross_parse(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(byte_lengths(texts) + LANE_BYTES, _BATCH_BYTES)
        return pa.concat_arrays(
            [
                _predict_language_batch(texts[chunk], broadcast_model.value)
                for chunk in chunks
            ]
        )

    return F.arrow_udf(cross_parse, "lang string, score double")(
        F.when(_has_letter(), F.col("text"))
    )


def _predict_language_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    normalised = [normalise_text(text or "") for text in texts.to_pylist()]
    sizes = np.array([len(text) for text in normalised])
    costs = np.array([cost for _, _, cost in model.values()])
    bits = count_phrases(normalised, list(model.values())) * costs
    best_indices = bits.argmin(axis=1)
    scores = np.maximum(8 * sizes - bits.min(axis=1), 0) / np.maximum(8 * sizes, 1)
    languages = np.where(
        sizes > 0, np.array(list(model), object)[best_indices], UNDETERMINED
    )
    return pa.StructArray.from_arrays(
        [pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"]
    )


def _build_suffix_transitions(sample: bytes) -> list[dict[int, int]]:
    """Build each state's transitions with the online algorithm of Blumer et al. (1985). State 0 is the start state."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(edges: dict[int, int], link: int, length: int) -> int:
        transitions.append(edges)
        suffix_links.append(link)
        max_lengths.append(length)
        return len(transitions) - 1

    for symbol in sample:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = suffix_links[target] = suffix_links[last] = add_state(
                dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
            )
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions

"""Language model scoring with online logistic context mixing (Mahoney, 2005).

Text is predicted bit by bit. For each of several context lengths, a hash table stores how often a 0 and a 1
followed each context in the training corpus. A mixer computes a weighted sum of these predictions as logits, with
weights gated by evidence level, and an adaptive probability map refines the sum. Both are trained online over the
corpus. During scoring, each predictor's weight keeps adapting to the current text and is reset for the next one.

Spark computes exact counts of all byte n-grams in the corpus; everything else is learned from those counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from edgewise.llm.arrays import to_list_array, to_struct_array, sigmoid, text_bytes
from edgewise.llm.tasks import (
    map_batches,
    iter_text_slices,
    sum_vectors,
    apply_text_udf,
    sanitize_text,
)
from edgewise.plans.scratch import Stored, store
from edgewise.plans.skew import choose_partition_count

# Context lengths in bytes. Each additional order roughly doubles the scoring time.
ORDERS = (0, 1, 2, 3, 4)
BOUNDARY = b"\xff"
PADDING = 7

SLICE_BYTES = 1 << 20
TABLE_BLOCK_BITS = 18
SLOTS_PER_GRAM = 32
LANE_GRAMS = 1 << 16
STEP_GRAMS = 1 << 10
ADAPTATION_BYTES = 512
ADAPTATION_RATE = 1e-3

# Counts are quantized to one byte: exact up to 32, then in steps of 15%. A slot holds the counts of 0 and of 1.
COUNT_LEVELS = np.concatenate([np.arange(32), 32 * 1.15 ** np.arange(224)])
# A predictor's evidence level is the number of these thresholds that its context count has reached.
EVIDENCE_COUNTS = (1, 8, 64)
MAX_LOGIT = 10

MIXER_SHAPE = (8 * (len(ORDERS) * len(EVIDENCE_COUNTS) + 1), len(ORDERS))
REFINER_SHAPE = (8 * (2 * MAX_LOGIT + 1), 2)
BIT_PLACES = np.arange(8, dtype=np.int16)


@dataclass(frozen=True)
class ContextMixer:
    """A fitted model: the hashed bit ``counters`` and the per-gate ``mixer`` and ``refiner`` weights."""

    counters: Broadcast
    mixer: np.ndarray
    refiner: np.ndarray

    def score(
        self, text: Column | str, adaptation_rate: float = ADAPTATION_RATE
    ) -> Column:
        """Return a struct with the ``log10_probability``, ``bits`` and ``bits_per_byte`` of the full text.

        ASCII letters are lowercased. The end-of-text marker is also predicted and counts as a byte, so null and
        empty texts have a finite score. Scores do not depend on other rows or on partitioning.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            nats = self._code_lengths(texts, adaptation_rate)
            bits = nats / log(2)
            num_bytes = pc.binary_length(texts).to_numpy() + 1
            return to_struct_array(
                log10_probability=-nats / log(10),
                bits=bits,
                bits_per_byte=bits / num_bytes,
            )

        schema = "log10_probability double, bits double, bits_per_byte double"
        return apply_text_udf(score_batch, schema, text, size=SLICE_BYTES)

    def _code_lengths(self, texts: pa.Array, rate: float) -> np.ndarray:
        """Return each text's code length in nats, scoring each block with weights adapted to the preceding blocks."""
        windows, offsets = _byte_windows(texts)
        nats = np.zeros(len(texts))
        weights_by_row = np.ones((len(texts), len(ORDERS) + 1), np.float32)
        for slice_start in range(0, len(windows), SLICE_BYTES):
            ngram_ids, ngrams = pd.factorize(
                _ngram_suffix(
                    windows[slice_start : slice_start + SLICE_BYTES], max(ORDERS)
                )
            )
            error_logits = self._doubts(ngrams)
            for row, (start, end) in enumerate(
                pairwise((offsets - slice_start).tolist())
            ):
                row_ngram_ids = ngram_ids[max(start, 0) : end - PADDING]
                weights = weights_by_row[row]
                for block_start in range(0, len(row_ngram_ids), ADAPTATION_BYTES):
                    block = error_logits.take(
                        row_ngram_ids[block_start : block_start + ADAPTATION_BYTES],
                        axis=0,
                    ).reshape(-1, len(weights))
                    odds = np.exp(np.minimum(block @ weights, 60))
                    inverse_probs = odds + 1
                    nats[row] += np.log(inverse_probs).sum()
                    weights -= (rate * ((odds / inverse_probs) @ block)).clip(-0.1, 0.1)
        return nats

    def _doubts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return logit contributions against the actual bit, shaped (n-grams, bits, predictors + 1), refiner last."""
        error_logits = np.empty((len(ngrams), 8, len(ORDERS) + 1), np.float32)
        for start in range(0, len(ngrams), 2 * STEP_GRAMS):
            chunk = slice(start, start + 2 * STEP_GRAMS)
            logits, gates = _predict_logits(
                self.counters.value, ngrams[chunk], _AS_COUNTED
            )
            logits *= self.mixer.T.take(gates, axis=1)
            slope, intercept = self.refiner.T.take(
                _refiner_gates(logits.sum(axis=0)), axis=1
            )
            error_signs = 1 - 2 * _unpack_bits(ngrams[chunk]).astype(np.float32)
            for input_index, values in enumerate(
                [*(logits * (slope * error_signs)), intercept * error_signs]
            ):
                error_logits[chunk, :, input_index] = values
        return error_logits


def fit_context_mixer(docs: DataFrame, max_table_bits: int = 24) -> ContextMixer:
    """Fit a context mixing model on the full ``text`` of every row in ``docs``; other columns are ignored.

    The hash table grows with the corpus up to ``2 ** max_table_bits`` two-byte slots, which bounds the broadcast
    size. Beyond that limit contexts share slots, but all are still counted. Null texts are treated as empty and
    duplicates are counted each time. A model fitted on empty input assigns eight bits to every byte.
    """
    texts = docs.select(sanitize_text("text").alias("text"))
    partial_counts = map_batches(texts, _count_ngrams, "gram bigint, count bigint")
    ngrams = store(partial_counts.groupBy("gram").agg(F.sum("count").alias("count")))
    table_bits = max(
        TABLE_BLOCK_BITS,
        min(max_table_bits, (SLOTS_PER_GRAM * ngrams.count).bit_length()),
    )
    counters = docs.sparkSession.sparkContext.broadcast(_count_bits(ngrams, table_bits))
    mixer, refiner = _fit_weights(ngrams, counters)
    ngrams.release()
    return ContextMixer(counters, mixer, refiner)


def _byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an eight-byte sliding window view and text offsets. A text's last ``PADDING`` windows lie between texts."""
    lowercased = pc.ascii_lower(texts).cast(pa.binary())
    content, offsets = text_bytes(
        pc.binary_join_element_wise(BOUNDARY * PADDING, lowercased, BOUNDARY, b"")
    )
    return np.ndarray(len(content) - PADDING, ">i8", content, strides=(1,)), offsets


def _ngram_suffix(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return the last byte of each n-gram together with the ``order`` context bytes before it."""
    return ngrams & ((1 << 8 * (order + 1)) - 1)


def _unpack_bits(ngrams: np.ndarray) -> np.ndarray:
    return np.unpackbits(ngrams.astype(np.uint8)).reshape(-1, 8)


def _hash_slots(ngrams: np.ndarray, order: int, table_bits: int) -> np.ndarray:
    """Return slot indices shaped (n-grams, bits). A context's slots are close together and indexed by bit prefix."""
    hashes = ((_ngram_suffix(ngrams, order) | 0xFF) - order).view(
        np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ (hashes >> 32)) * np.uint64(0xD6E8FEB86659FD93)
    return (hashes >> (64 - table_bits)).view(np.int64)[:, None] ^ _BIT_PREFIXES.take(
        ngrams & 0xFF, axis=0
    )


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    key_ids, unique_keys = pd.factorize(keys)
    return unique_keys, np.bincount(key_ids, counts).astype(np.int64)


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Count byte n-grams, pre-aggregating a few million counts at a time before yielding them to Spark."""
    buffer: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        ngrams, counts = _sum_counts_by_key(*map(np.concatenate, zip(*buffer)))
        buffer.clear()
        return pa.record_batch({"gram": ngrams, "count": counts})

    for text_slice in iter_text_slices(batch["text"], SLICE_BYTES):
        windows, offsets = _byte_windows(batch["text"][text_slice])
        within_text = np.ones(len(windows), bool)
        within_text[offsets[1:-1, None] - np.arange(1, PADDING + 1)] = False
        for slice_start in range(0, len(windows), SLICE_BYTES):
            if sum(len(ngrams) for ngrams, _ in buffer) > 2 * SLICE_BYTES:
                yield flush()
            chunk = slice(slice_start, slice_start + SLICE_BYTES)
            buffer.append(
                np.unique(
                    _ngram_suffix(windows[chunk], max(ORDERS))[within_text[chunk]],
                    return_counts=True,
                )
            )
    if buffer:
        yield flush()


def _count_bits(ngrams: Stored, table_bits: int) -> np.ndarray:
    """Build the hash table of bit counts. Executors aggregate it by block, so only the final table is collected."""

    def scatter_counts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cells, counts = [], []
        for order in ORDERS:
            suffixes, totals = _sum_counts_by_key(
                _ngram_suffix(batch["gram"].to_numpy(), order),
                batch["count"].to_numpy(),
            )
            cells.append(
                (
                    2 * _hash_slots(suffixes, order, table_bits)
                    + _unpack_bits(suffixes)
                ).ravel()
            )
            counts.append(np.repeat(totals, 8))
        cells = np.concatenate(cells)
        counts = np.concatenate(counts)
        sort_indices = np.argsort(cells)
        blocks, local_cells = np.divmod(cells[sort_indices], 2 << TABLE_BLOCK_BITS)
        block_ids, starts = np.unique(blocks, return_index=True)
        offsets = np.append(starts, len(cells))
        list_columns = {
            "cells": to_list_array(local_cells.astype(np.int32), offsets),
            "counts": to_list_array(counts[sort_indices], offsets),
        }
        yield pa.record_batch({"block": block_ids, **list_columns})

    def aggregate_block(
        block_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 << TABLE_BLOCK_BITS, np.int64)
        for batch in batches:
            np.add.at(
                totals,
                batch["cells"].flatten().to_numpy(),
                batch["counts"].flatten().to_numpy(),
            )
        levels = np.searchsorted(
            (COUNT_LEVELS[:-1] + COUNT_LEVELS[1:]) / 2, totals
        ).astype(np.uint8)
        yield pa.record_batch(
            {"block": pa.array(block_key), "levels": [levels.tobytes()]}
        )

    # Sort n-grams by suffix so that counts for their shorter contexts are combined before the shuffle.
    sorted_ngrams = ngrams.rows.sortWithinPartitions(
        *(col("gram") % (1 << 8 * (order + 1)) for order in ORDERS[2:-1])
    )
    partial_counts = map_batches(
        sorted_ngrams,
        scatter_counts,
        "block bigint, cells array<int>, counts array<bigint>",
    )
    blocks = partial_counts.groupBy("block").applyInArrow(
        aggregate_block, "block bigint, levels binary"
    )
    table = np.zeros((1 << table_bits - TABLE_BLOCK_BITS, 1 << TABLE_BLOCK_BITS), "<u2")
    for block, levels in blocks.collect():
        table[block] = np.frombuffer(levels, "<u2")
    return table.ravel()


def _build_logit_tables(holdout_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Build logit and evidence tables by actual bit and slot value, subtracting ``holdout_count`` from that bit's count."""
    bit, ones, zeros = np.meshgrid([0, 1], COUNT_LEVELS, COUNT_LEVELS, indexing="ij")
    ones = np.maximum(ones - holdout_count * bit, 0)
    zeros = np.maximum(zeros - holdout_count * (1 - bit), 0)
    logits = (
        np.log((ones + 0.2) / (zeros + 0.2))
        .clip(-MAX_LOGIT, MAX_LOGIT)
        .astype(np.float32)
    )
    return (
        logits.ravel(),
        np.searchsorted(EVIDENCE_COUNTS, ones + zeros, "right")
        .astype(np.int16)
        .ravel(),
    )


_AS_COUNTED = _build_logit_tables(0)
_AS_IF_UNSEEN = _build_logit_tables(1)
_BIT_PREFIXES = (np.arange(256, 512)[:, None] >> (8 - BIT_PLACES)).astype(np.int64)


def _predict_logits(
    counters: np.ndarray,
    ngrams: np.ndarray,
    lookup_tables: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logits of a 1 bit, shaped (orders, n-grams, bits), and the mixer gate for each n-gram and bit."""
    logit_table, evidence_table = lookup_tables
    table_bits = len(counters).bit_length() - 1
    actual_bit_offsets = _unpack_bits(ngrams).astype(np.int64) << 16
    states = np.array(
        [
            counters.take(_hash_slots(ngrams, order, table_bits)) | actual_bit_offsets
            for order in ORDERS
        ]
    )
    return (
        logit_table.take(states),
        8 * evidence_table.take(states).sum(axis=0, dtype=np.int16) + BIT_PLACES,
    )


def _refiner_gates(mixed_logits: np.ndarray) -> np.ndarray:
    return (
        8 * (mixed_logits.clip(-MAX_LOGIT, MAX_LOGIT) + MAX_LOGIT).astype(np.int16)
        + BIT_PLACES
    )


class GatedLayer:
    """A layer with one logistic unit per gate, trained with online Newton steps (Hazan, Agarwal and Kale, 2007)."""

    def __init__(
        self, shape: tuple[int, int], initial_weights: float | tuple[float, ...]
    ):
        self.weights = np.full(shape, initial_weights, np.float64)
        self._curvature = np.tile(20 * np.eye(shape[1]), (shape[0], 1, 1))

    def step(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        bits: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Run one training step on ``bits`` with ``counts`` as sample weights, and return the pre-update logits."""
        logits = (self.weights.T.take(gates, axis=1) * inputs).sum(axis=0)
        probs = sigmoid(logits)
        errors = bits - probs

        def sum_by_gate(values: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    np.bincount(gates.ravel(), row.ravel(), len(self.weights))
                    for row in values
                ]
            ).T

        weighted_inputs = inputs * (counts * np.maximum(probs * (1 - probs), errors**2))
        self._curvature += np.stack(
            [sum_by_gate(weighted_inputs * row) for row in inputs], axis=1
        )
        self.weights += np.linalg.solve(
            self._curvature, sum_by_gate(inputs * (counts * errors))[..., None]
        )[..., 0]
        return logits

    def summary(self) -> np.ndarray:
        """Return the training state as a flat vector that can be summed across data shards."""
        return np.concatenate(
            [self._curvature, self._curvature @ self.weights[..., None]], axis=2
        ).ravel()

    def merged(self, summaries: np.ndarray) -> np.ndarray:
        """Return the curvature-weighted average of the shards' weights, given their summed ``summaries``."""
        table = summaries.reshape(*self.weights.shape, -1)
        return np.linalg.solve(table[..., :-1], table[..., -1:])[..., 0].astype(
            np.float32
        )


def _untrained_layers() -> tuple[GatedLayer, GatedLayer]:
    return GatedLayer(MIXER_SHAPE, 1 / len(ORDERS)), GatedLayer(REFINER_SHAPE, (1, 0))


def _fit_weights(ngrams: Stored, counters: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Train the mixer and refiner on n-gram shards in parallel, each in hash order, then merge the weights.

    Each n-gram is predicted from leave-one-out counts to simulate unseen text.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        mixer, refiner = _untrained_layers()
        for batch in shard.sort_by("draw").combine_chunks().to_batches(STEP_GRAMS):
            batch_ngrams = batch["gram"].to_numpy()
            counts = batch["count"].to_numpy()[:, None]
            mixed_logits = mixer.step(
                *_predict_logits(counters.value, batch_ngrams, _AS_IF_UNSEEN),
                _unpack_bits(batch_ngrams),
                counts
            )
            refiner.step(
                np.array([mixed_logits, np.ones_like(mixed_logits)]),
                _refiner_gates(mixed_logits),
                _unpack_bits(batch_ngrams),
                counts,
            )
        return pa.table(
            {"layer": [0, 1], "vector": [mixer.summary(), refiner.summary()]}
        )

    num_shards = max(1, ceil(ngrams.count / LANE_GRAMS))
    sharded = ngrams.rows.withColumn("draw", xxhash64("gram")).withColumn(
        "lane", pmod("draw", lit(num_shards))
    )
    sharded = sharded.repartition(choose_partition_count(sharded, ngrams.count), "lane")
    shard_summaries = sharded.groupBy("lane").applyInArrow(
        train_shard, "layer bigint, vector array<double>"
    )
    sums_by_layer = dict(sum_vectors(shard_summaries, "layer").collect())
    layers = enumerate(_untrained_layers())
    return tuple(
        layer.merged(np.array(sums_by_layer.get(index, layer.summary())))
        for index, layer in layers
    )

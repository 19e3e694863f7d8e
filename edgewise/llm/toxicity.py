"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no labelled clean examples.

The negative-class risk is estimated as the risk on unlabelled texts minus the toxic share implied by the class
prior, and is constrained to be non-negative (Kiryo, Niu, du Plessis and Sugiyama, 2017).
The classifier is linear in word and prefix features, so all inflections of a stem share its weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, greatest, lit, log

from edgewise.llm.arrays import (
    WORD_SEPARATOR,
    to_list_array,
    to_struct_array,
    extract_letters,
    lengths_to_offsets,
    offsets_to_row_indices,
    splitmix64,
    sigmoid,
)
from edgewise.llm.fitting import minimize_adam, sample_texts
from edgewise.llm.tasks import (
    map_batches,
    iter_text_chunks,
    iter_text_slices,
    apply_text_udf,
    sanitize_text,
)
from edgewise.plans.scratch import Stored, store

STEM_LENGTHS = (4, 5, 6, 7)
LETTER_WEIGHTS = splitmix64(np.arange(1, 65, dtype=np.uint64))
SHORT_TEXT_WORDS = 50
PASSAGE_WORDS = 2_000
MIN_PRECISION = 0.4
SPARSITY = 0.003
TRAINING_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over hashed ``features``. ``bias`` is the logit of a text that matches no feature."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1. Null, empty and wordless texts get the model's minimum score.

        A long text is split into equal-length passages and gets the maximum passage score, so that length
        neither dilutes a toxic passage nor accumulates weak signals.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            text_idx, positions, columns, word_counts = _find_feature_matches(
                texts, self.features
            )
            passage_counts = 1 + word_counts // PASSAGE_WORDS
            passage_offsets = lengths_to_offsets(passage_counts)
            passage_idx = (
                passage_offsets[text_idx]
                + positions * passage_counts[text_idx] // word_counts[text_idx]
            )
            rows, columns, values = _build_feature_matrix(
                passage_idx,
                columns,
                np.repeat(word_counts / passage_counts, passage_counts),
            )
            logits = self.bias + np.bincount(
                rows, values * self.weights[columns], passage_offsets[-1]
            )
            return pa.array(sigmoid(np.maximum.reduceat(logits, passage_offsets[:-1])))

        return apply_text_udf(score_batch, "double", text)


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 4_000,
    max_unlabelled: int = 16_000,
    max_features: int = 1_024,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``), with ``confirmed`` (``doc_id``) listing known toxic texts.

    ``prior`` is the fraction of toxic texts in ``docs``. Training uses at most ``max_confirmed`` confirmed texts
    and ``max_unlabelled`` texts sampled from all of ``docs``, each vectorized in Spark to at most
    ``max_features`` values. Ids are deduplicated, rows with a null id or text are dropped, and other
    columns are ignored. With no confirmed texts, or with a prior of 0, every score is 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the class prior must lie between 0 and 1, not {prior}")
    toxic_df = sample_texts(docs, confirmed.select("doc_id"), max_confirmed, seed)
    unlabelled_df = sample_texts(docs, docs.select("doc_id"), max_unlabelled, seed)
    combined_df = toxic_df.withColumn("toxic", lit(True)).union(
        unlabelled_df.withColumn("toxic", lit(False))
    )
    sample = store(
        combined_df.select(sanitize_text("text").alias("text"), "toxic", "doc_id"),
        toxic=count_if("toxic"),
    )
    try:
        if not prior or not 0 < sample.metrics["toxic"] < sample.count:
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
        features, llr_scores = _select_features(sample, prior, max_features)
        *weights, bias = _minimize_risk(
            _build_training_examples(sample.rows, features), llr_scores, prior
        )
    finally:
        sample.release()
    nonzero_idx = np.flatnonzero(weights)
    return ToxicityModel(features[nonzero_idx], np.array(weights)[nonzero_idx], bias)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of all words and prefixes, the word index of each hash, and per-text word offsets."""
    codes, offsets = extract_letters(texts)
    separators = np.flatnonzero(codes == WORD_SEPARATOR)
    spans = np.diff(separators, append=len(codes))
    positions = np.arange(len(codes)) - np.repeat(separators, spans)
    prefix_sums = np.cumsum(
        codes * LETTER_WEIGHTS.take(positions % len(LETTER_WEIGHTS))
    )
    starts = separators[spans > 1]
    lengths = spans[spans > 1] - 1
    hashes = [~(prefix_sums[starts + lengths] - prefix_sums[starts])]
    word_idx = [np.arange(len(starts))]
    for length in STEM_LENGTHS:
        eligible_idx = np.flatnonzero(lengths >= length)
        hashes.append(
            prefix_sums[starts[eligible_idx] + length]
            - prefix_sums[starts[eligible_idx]]
        )
        word_idx.append(eligible_idx)
    return (
        np.concatenate(hashes).view(np.int64),
        np.concatenate(word_idx),
        np.searchsorted(starts, offsets),
    )


def _find_feature_matches(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, word position and feature index of each match, plus the word count of each text."""
    feature_index = pd.Index(features)
    word_counts = np.zeros(len(texts), np.int64)
    matches = []
    for hashes, word_idx, offsets in map(_hash_words, iter_text_chunks(texts)):
        columns = feature_index.get_indexer(hashes)
        matched_word_idx = word_idx[columns >= 0]
        text_idx = offsets_to_row_indices(offsets)[matched_word_idx]
        matches.append(
            (
                text_idx,
                word_counts[text_idx] + matched_word_idx - offsets[text_idx],
                columns[columns >= 0],
            )
        )
        word_counts += np.diff(offsets)
    return *map(np.concatenate, zip(*matches)), word_counts


def _build_feature_matrix(
    rows: np.ndarray, columns: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build a sparse COO matrix of match counts with square-root length normalization.

    A single match in a short text has a value of about 1.
    """
    keys, counts = np.unique((rows << 32) | columns, return_counts=True)
    return (
        keys >> 32,
        keys & 0xFFFFFFFF,
        counts / np.sqrt(1 + lengths[keys >> 32] / SHORT_TEXT_WORDS),
    )


def _select_features(
    sample: Stored, prior: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most significantly overrepresented in confirmed texts, and their log-likelihood ratios."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for span in iter_text_slices(batch["text"]):
            hashed = map(_hash_words, iter_text_chunks(batch["text"][span]))
            hashes, text_idx = zip(
                *(
                    (chunk_hashes, offsets_to_row_indices(offsets)[word_idx])
                    for chunk_hashes, word_idx, offsets in hashed
                )
            )
            feature_idx, unique_hashes = pd.factorize(np.concatenate(hashes))
            keys = pd.unique((np.concatenate(text_idx) << 32) | feature_idx)
            is_toxic = batch["toxic"][span].to_numpy(zero_copy_only=False)[keys >> 32]
            counts = np.bincount(
                2 * (keys & 0xFFFFFFFF) + is_toxic, minlength=2 * len(unique_hashes)
            )
            yield pa.record_batch(
                {
                    "feature": unique_hashes,
                    "unlabelled": counts[::2],
                    "toxic": counts[1::2],
                }
            )

    num_confirmed = sample.metrics["toxic"]
    partial_counts = map_batches(
        sample.rows,
        count_doc_frequencies,
        "feature bigint, unlabelled bigint, toxic bigint",
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled")
    )
    observed = col("toxic")
    expected = greatest(
        col("unlabelled") * num_confirmed / (sample.count - num_confirmed),
        prior * observed,
    )
    llr = observed * log(observed / expected) - observed + expected
    candidates = counts.where(
        (observed >= min(2, num_confirmed))
        & (prior * observed >= MIN_PRECISION * expected)
    )
    top_features = (
        candidates.select("feature", llr.alias("surprise"))
        .orderBy(desc("surprise"), "feature")
        .limit(max_features)
    )
    return tuple(column.to_numpy() for column in top_features.toArrow().columns)


def _build_training_examples(sample: DataFrame, features: np.ndarray) -> pa.Table:
    """Collect each sampled text's ``toxic`` label and sparse feature vector (``columns`` and ``values``)."""

    def vectorize(texts: pa.Array) -> pa.Array:
        text_idx, _, columns, word_counts = _find_feature_matches(texts, features)
        rows, columns, values = _build_feature_matrix(text_idx, columns, word_counts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return to_struct_array(
            columns=to_list_array(columns.astype(np.int32), offsets),
            values=to_list_array(values, offsets),
        )

    vector = apply_text_udf(
        vectorize, "columns array<int>, values array<double>", "text"
    )
    collected = (
        sample.select("toxic", "doc_id", vector.alias("row"))
        .select("toxic", "doc_id", "row.*")
        .toArrow()
    )
    return collected.sort_by([("toxic", "ascending"), ("doc_id", "ascending")])


def _minimize_risk(
    examples: pa.Table, llr_scores: np.ndarray, prior: float
) -> np.ndarray:
    """Minimize the non-negative PU risk under the sigmoid loss and return the weights followed by the bias.

    Weights are non-negative, so no word can offset a toxic one. Features with a lower log-likelihood ratio are
    more likely to have been selected by chance, so they get a stronger L1 penalty.
    """
    is_toxic = examples["toxic"].to_numpy()
    num_features = len(llr_scores)
    rows = pc.list_parent_indices(examples["columns"]).to_numpy()
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    pos_weights = prior * is_toxic / is_toxic.sum()
    neg_weights = ~is_toxic / (~is_toxic).sum() - pos_weights
    penalty = (
        SPARSITY
        * prior
        / np.sqrt(is_toxic.sum())
        * llr_scores.max(initial=1)
        / np.maximum(llr_scores, 0.1)
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        scores = sigmoid(
            params[-1] + np.bincount(rows, values * params[columns], len(is_toxic))
        )
        neg_class_risk = neg_weights @ scores
        logit_grads = (
            (neg_weights - pos_weights if neg_class_risk >= 0 else -neg_weights)
            * scores
            * (1 - scores)
        )
        return np.append(
            np.bincount(columns, values * logit_grads[rows], num_features) + penalty,
            logit_grads.sum(),
        )

    initial_params = np.append(np.zeros(num_features), np.log(prior / 2))
    return minimize_adam(
        compute_gradient,
        initial_params,
        TRAINING_STEPS,
        0.2,
        lowest=np.append(np.zeros(num_features), -np.inf),
    )

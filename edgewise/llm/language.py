"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter, in any script, is assigned a random bipolar vector. A trigram is encoded by binding its letter vectors,
each rotated by its position; a text or language is encoded by bundling (summing) its trigram vectors. Trigrams are
weighted by the square root of their count so that frequently repeated words do not dominate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_like, when

from edgewise.llm.arrays import (
    to_struct_array,
    extract_letters,
    offsets_to_row_indices,
    splitmix64,
)
from edgewise.llm.tasks import (
    map_batches,
    iter_text_slices,
    sum_vectors,
    apply_text_udf,
    sanitize_text,
)

UNDETERMINED = "und"
LETTER_BITS = 21
ENCODE_BATCH_TEXTS = 48
ENCODE_BATCH_TRIGRAMS = 256
MAX_PROFILE_BYTES = 1 << 27


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted model: the sorted ``languages`` and one L2-normalized row of ``prototypes`` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the closest ``lang`` to the full text and its cosine similarity ``score`` from 0 to 1.

        Ties go to the first language. The result is ``und`` with a score of 0 if the text is null or has no
        letters, or if the model has no languages.
        """
        valid_text = when(regexp_like(text, lit(r"\p{L}")), sanitize_text(text))
        return apply_text_udf(self._closest, "lang string, score double", valid_text)

    def _closest(self, texts: pa.Array) -> pa.Array:
        starts = range(0, len(texts), ENCODE_BATCH_TEXTS)
        vectors = np.concatenate(
            [
                self._vectors(texts[start : start + ENCODE_BATCH_TEXTS])
                for start in starts
            ]
        )
        undetermined_scores = np.where(vectors.any(axis=1), -np.inf, 0)
        similarities = np.column_stack(
            [
                undetermined_scores,
                np.einsum("td,ld->tl", _l2_normalize(vectors), self.prototypes),
            ]
        )
        labels = pa.array([UNDETERMINED, *self.languages])
        return to_struct_array(
            lang=labels.take(similarities.argmax(axis=1)),
            score=similarities.max(axis=1).clip(0, 1),
        )

    def _vectors(self, texts: pa.Array) -> np.ndarray:
        """Encode a small batch of texts together so that shared trigrams are encoded only once."""
        trigrams, row_indices = _extract_trigrams(texts)
        trigram_ids, vocabulary = pd.factorize(trigrams)
        counts = np.bincount(
            row_indices * len(vocabulary) + trigram_ids,
            minlength=len(texts) * len(vocabulary),
        )
        return _encode_hypervectors(
            vocabulary,
            counts.reshape(len(texts), -1),
            self.prototypes.shape[1],
            self.seed,
        )


def fit_language_profiles(
    docs: DataFrame, dimensions: int = 2_048, seed: int = 0
) -> LanguageProfiles:
    """Fit a prototype vector for each ``lang`` from the full ``text`` of every row; other columns are ignored.

    Trigrams are counted in each task and summed by language and trigram, so a dominant language does not cause
    skew. Rows with a null language or no letters are ignored; duplicate rows are counted each time.
    """
    if dimensions < 256 or dimensions % 64:
        raise ValueError(
            f"dimensions must be a multiple of 64 and at least 256, not {dimensions}"
        )

    def count_trigrams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for language, rows in _split_by_language(batch):
            for text_slice in iter_text_slices(rows["text"]):
                trigrams, counts = np.unique(
                    _extract_trigrams(rows["text"][text_slice])[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "trigram": trigrams,
                        "count": counts,
                    }
                )

    def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for language, rows in _split_by_language(batch):
            vectors = _encode_hypervectors(
                rows["trigram"].to_numpy(),
                rows["count"].to_numpy()[None],
                dimensions,
                seed,
            )
            yield pa.record_batch(
                {"lang": pa.repeat(language, 1), "vector": list(vectors)}
            )

    labelled_docs = docs.where("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    partial_counts = map_batches(
        labelled_docs, count_trigrams, "lang string, trigram bigint, count bigint"
    )
    counts = partial_counts.groupBy("lang", "trigram").agg(
        F.sum("count").alias("count")
    )
    language_vectors = sum_vectors(
        map_batches(counts, encode_batch, "lang string, vector array<double>"), "lang"
    )
    max_languages = MAX_PROFILE_BYTES // (8 * dimensions)
    profiles = language_vectors.orderBy("lang").limit(max_languages + 1).toArrow()
    if len(profiles) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values, too many to send their profiles to every task"
        )
    prototypes = pc.list_flatten(profiles["vector"]).to_numpy().reshape(-1, dimensions)
    return LanguageProfiles(
        tuple(profiles["lang"].to_pylist()), _l2_normalize(prototypes), seed
    )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all trigrams of letters and word separators, each packed into an integer, and their row indices."""
    codes, offsets = extract_letters(texts)
    codes64 = codes.astype(np.int64)
    row_indices = offsets_to_row_indices(offsets)
    within_text = row_indices[:-2] == row_indices[2:]
    return (
        (codes64[:-2] << 2 * LETTER_BITS) | (codes64[1:-1] << LETTER_BITS) | codes64[2:]
    )[within_text], row_indices[2:][within_text]


def _encode_hypervectors(
    trigrams: np.ndarray, counts: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Encode each row of ``counts`` as a hypervector. Weights are rounded to integers so sums are order-independent.

    Letter vectors are bit-packed, with a set bit representing -1, so binding is an XOR.
    """
    letter_codes = (trigrams >> np.array([[2 * LETTER_BITS], [LETTER_BITS], [0]])) & (
        (1 << LETTER_BITS) - 1
    )
    letter_ids, alphabet = pd.factorize(letter_codes.ravel())
    letter_seeds = splitmix64((alphabet + (seed << LETTER_BITS)).view(np.uint64))
    letter_vectors = splitmix64(
        letter_seeds[:, None] + np.arange(1, dimensions // 64 + 1, dtype=np.uint64)
    )
    position_lookups = list(
        zip(
            (np.roll(letter_vectors, shift, axis=1) for shift in (2, 1, 0)),
            letter_ids.reshape(3, -1),
        )
    )

    weights = np.rint(4 * np.sqrt(counts))
    totals = weights.sum(axis=1, keepdims=True)
    weights = weights.astype(np.float32 if totals.max() < 1 << 24 else np.float64)
    negative_sums = np.zeros((len(counts), dimensions), weights.dtype)
    for start in range(0, len(trigrams), ENCODE_BATCH_TRIGRAMS):
        chunk = slice(start, start + ENCODE_BATCH_TRIGRAMS)
        first, second, third = (
            rotated.take(indices[chunk], axis=0)
            for rotated, indices in position_lookups
        )
        trigram_bits = np.unpackbits((first ^ second ^ third).view(np.uint8), axis=1)
        negative_sums += weights[:, chunk] @ trigram_bits.astype(weights.dtype)
    return totals - 2 * negative_sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1)


def _split_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    return (
        (language, batch.filter(pc.equal(batch["lang"], language)))
        for language in batch["lang"].unique()
    )

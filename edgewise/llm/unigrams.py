"""A unigram model with additive smoothing, used as a baseline for language model scores."""

from collections.abc import Iterator
from dataclasses import replace
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
)

from edgewise.functions.numbers import total
from edgewise.llm.arrays import to_list_array, to_struct_array, words
from edgewise.llm.tasks import (
    map_batches,
    iter_text_slices,
    apply_text_udf,
    sanitize_text,
)
from edgewise.plans.scratch import Stored, store
from edgewise.plans.skew import skew_lookup_join

SLICE_BYTES = 1 << 22
ENTRY_BYTES = 12


def unigram_scores(
    docs: DataFrame,
    train_df: DataFrame,
    smoothing: float = 0.1,
    common_bytes: int = 1 << 23,
) -> DataFrame:
    """Score ``docs``, adding ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` and dropping ``text``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended. Given ``N`` tokens and
    vocabulary size ``V`` in ``train_df``, a token seen ``c`` times adds ``log10((c + s) / (N + s * (V + 1)))`` to
    the score, where ``s`` is ``smoothing``. A null text is treated as empty and has only the end token. Duplicate
    rows are counted and scored separately. With no training rows, every score is 0. Existing columns with the four
    output names are overwritten.

    The vocabulary is exact and unbounded. Its most frequent words, up to ``common_bytes``, are broadcast and bypass
    the join used for all other words. That join is salted to handle words that are hot keys only in ``docs``.
    """
    texts = train_df.select(sanitize_text("text").alias("text"))
    partial_counts = map_batches(texts, _count_words, "word string, count bigint")
    vocabulary = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        words=total("count"),
    )
    num_end_tokens = train_df.count()
    train_tokens = vocabulary.metrics["words"] + num_end_tokens
    vocab_size = vocabulary.count + bool(num_end_tokens)
    is_common = col("count") >= _min_count_within_budget(vocabulary, common_bytes)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        vocabulary.rows.filter(is_common).toArrow().combine_chunks()
    )

    def look_up_common_words(texts: pa.Array) -> pa.Array:
        tokens, text_idx = words(pc.ascii_lower(texts))
        vocab_idx = (
            pc.index_in(tokens, value_set=broadcast_vocab.value["word"])
            .fill_null(-1)
            .to_numpy()
        )
        is_matched = vocab_idx >= 0
        log_counts = np.log10(
            broadcast_vocab.value["count"].to_numpy()[vocab_idx[is_matched]] + smoothing
        )
        return to_struct_array(
            common=np.bincount(text_idx[is_matched], minlength=len(texts)),
            logs=np.bincount(text_idx[is_matched], log_counts, len(texts)).astype(
                np.float64
            ),
            others=to_list_array(
                tokens.filter(~is_matched),
                np.searchsorted(text_idx[~is_matched], np.arange(len(texts) + 1)),
            ),
        )

    lookup_result = apply_text_udf(
        look_up_common_words,
        "common bigint, logs double, others array<string>",
        "text",
        size=SLICE_BYTES,
    )
    passthrough_cols = (
        "`{}`".format(name.replace("`", "``"))
        for name in docs.columns
        if name != "text"
    )
    passthrough_struct = struct(lit(0).alias("text"), *passthrough_cols)
    df = docs.select(
        passthrough_struct.alias("row"), lookup_result.alias("words")
    ).select("row", "words.*")
    indexed_df = df.withColumns(
        {"number": monotonically_increasing_id(), "n_others": size("others")}
    )
    stored = store(indexed_df, others=total("n_others"))
    df = stored.rows.drop("others")
    unmatched_words = stored.viewed("number", "explode(others) AS word")
    rare_df = skew_lookup_join(
        replace(unmatched_words, count=stored.metrics["others"]),
        vocabulary.rows.filter(~is_common),
        "word",
    )
    rare_df = rare_df.groupBy("number").agg(
        count("*").alias("rare"),
        F.sum(F.log10(col("count") + smoothing)).alias("rare_logs"),
    )
    n_tokens = col("common") + col("n_others") + 1
    log_count_sum = (
        col("logs")
        + coalesce("rare_logs", lit(0.0))
        + log10(num_end_tokens + smoothing)
    )
    score_cols = {
        "n_tokens": n_tokens,
        "n_known": col("common") + coalesce("rare", lit(0)) + int(num_end_tokens > 0),
        "train_tokens": lit(train_tokens).cast("long"),
        "base_score": log_count_sum
        - n_tokens * log10(train_tokens + smoothing * (vocab_size + 1)),
    }
    score_cols["base_score"] += (col("n_others") - coalesce("rare", lit(0))) * log10(
        smoothing
    )
    scored_row = col("row")
    for name, value in score_cols.items():
        scored_row = scored_row.withField(name, value)
    return (
        df.join(rare_df, "number", "left")
        .select(scored_row.dropFields("text").alias("row"))
        .select("row.*")
    )


def _count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for span in iter_text_slices(batch["text"], SLICE_BYTES):
        word_counts = words(pc.ascii_lower(batch["text"][span]))[0].value_counts()
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _min_count_within_budget(vocabulary: Stored, budget_bytes: int) -> int:
    """Return the smallest power of two such that all words with at least that count fit in ``budget_bytes``."""
    bucket = length(F.bin("count")).alias("tier")
    bucket_sizes = vocabulary.rows.groupBy(bucket).agg(
        F.sum(octet_length("word") + ENTRY_BYTES)
    )
    for bit_length, size_bytes in sorted(bucket_sizes.collect(), reverse=True):
        budget_bytes -= size_bytes
        if budget_bytes < 0:
            return 1 << bit_length
    return 1

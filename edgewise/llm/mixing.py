"""Mix sources to target weights by hash thresholds, with built-in functions only.

Every document draws a fixed random number. A source is taken whole as often as its target allows, and once
more below the draw at which its words fill the rest. That threshold is found in a histogram of words by source
and leading bits of the draw; only the bucket in which the budget runs out is opened, by further bits. No
document is sorted or shuffled, and a dominant source is summed in every task like any other.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    get,
    least,
    lit,
    octet_length,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from edgewise.functions.numbers import total
from edgewise.plans.ordering import with_row_number
from edgewise.plans.scratch import Stored, store
from edgewise.plans.strategies import hint_build_side

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SAMPLE_HASH_BITS = 60
SOURCE_BYTES = 96


def word_count(text: Column | str) -> Column:
    """The runs of characters between ASCII white space; 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Each ``source``, by code point and null last, with the next ``weight`` of the repeating ``cycle``."""
    sources = store(docs.select("source", _source_key()).distinct())
    weights = array(*(lit(float(weight)) for weight in cycle))
    weight = get(weights, ((col("place") - 1) % len(cycle)).cast("int"))
    return with_row_number(sources, [], ["key"], "place").select(
        "source", weight.alias("weight")
    )


@dataclass(frozen=True)
class Mixture:
    """How often each document of ``docs`` is taken. Made by ``plan_mixture``."""

    docs: DataFrame
    sizes: Stored
    sources: Stored
    seed: int

    def report(self) -> DataFrame:
        """Per document ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies``."""
        return self._with_copies(self.sizes.rows).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """The mixed corpus: each row with all its columns, as often as it is taken."""
        boxed = self.docs.select(
            _source_key(), _draw(self.seed), struct("*").alias("row")
        )
        taken = self._with_copies(boxed).filter("copies > 0")
        return taken.select("row", expr("explode(sequence(1L, copies))")).select(
            "row.*"
        )

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        return _join_sources(rows, self.sources).withColumn(
            "copies", expr("epochs + IF(draw < threshold, 1, 0)")
        )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    bucket_bits: int = 12,
) -> Mixture:
    """Divide ``share`` of all words of ``docs`` (``doc_id``, ``text``, ``source``) among the sources.

    ``weights`` has ``source`` and ``weight``; several rows of a source add up, and a source without a positive
    weight is left out. No target exceeds ``max_epochs`` times its source's size; the excess goes to the others
    by weight. The words taken miss a target by at most half the document at the threshold, and mixtures are
    nested: with the same seed, a larger target takes every document at least as often.

    Null is a source like any other. A null text has no words, and a source without words is not taken. Rows
    equal in id and text draw alike, so they are taken or left as one. Other columns play no part, and no rows
    give an empty mixture.
    """
    if share < 0 or max_epochs < 1 or bucket_bits < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and bucket_bits must be at least 1"
        )
    sizes = store(
        docs.select(
            "doc_id",
            "source",
            _source_key(),
            _draw(seed),
            word_count("text").alias("size"),
        )
    )
    weighed = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    totals = sizes.rows.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = _materialize_sources(
        totals.join(weighed, "key", "left").fillna(0.0, "weight"),
        words=total("source_size"),
    )

    cap = max_epochs * col("source_size")
    level = _solve_words_per_weight(sources.rows, cap, share * sources.metrics["words"])
    targets = sources.rows.withColumn("target", least(level * col("weight"), cap))
    targets = targets.withColumn(
        "epochs", expr("floor(target) div greatest(source_size, 1)")
    )
    budgets = targets.selectExpr(
        "key", "target - epochs * source_size AS budget"
    ).filter("budget > 0")
    thresholds = _compute_sampling_thresholds(
        sizes.rows.filter("size > 0"), budgets, bucket_bits
    )
    return Mixture(
        docs,
        sizes,
        _materialize_sources(
            targets.join(thresholds, "key", "left").fillna(0, "threshold")
        ),
        seed,
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, words: float) -> float:
    """Raise the level until no further source reaches its cap."""
    level = 0.0
    while True:
        capped = level * col("weight") >= cap
        given, open_weight = sources.agg(
            total(when(capped, cap)), total(when(~capped, col("weight")))
        ).first()
        if not open_weight or (words - given) / open_weight <= level:
            return level
        level = (words - given) / open_weight


def _compute_sampling_thresholds(
    candidates: DataFrame, budgets: DataFrame, bucket_bits: int
) -> DataFrame:
    """Per ``key`` of ``budgets``, the ``threshold`` below which the draws hold most nearly ``budget`` words."""
    earlier = F.sum("words").over(Window.partitionBy("key").orderBy("low")) - col(
        "words"
    )
    settled = []
    for shift in range(SAMPLE_HASH_BITS - bucket_bits, -bucket_bits, -bucket_bits):
        histogram = candidates.groupBy(
            "key", shiftright("draw", max(shift, 0)).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        left_over = histogram.join(budgets, "key").withColumn(
            "budget", col("budget") - earlier
        )
        boundary = _materialize_sources(
            left_over.filter("budget >= 0 AND budget < words"),
            open=expr("count_if(low < high)"),
        )
        single = boundary.rows.filter("low = high")
        settled.append(
            single.selectExpr("key", "low + IF(2 * budget >= words, 1, 0) AS threshold")
        )
        if not boundary.metrics["open"]:
            break
        inside = _join_sources(candidates, boundary).filter(
            "low < high AND draw BETWEEN low AND high"
        )
        candidates = store(inside.select("key", "draw", "size")).rows
        budgets = boundary.rows.select("key", "budget")
    return reduce(DataFrame.union, settled)


def _source_key() -> Column:
    """The source as a join key that is never null and that sorts null last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-")).alias(
        "key"
    )


def _draw(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - SAMPLE_HASH_BITS
    ).alias("draw")


def _materialize_sources(rows: DataFrame, **metrics: Column) -> Stored:
    return store(rows, size_bytes=total(octet_length("key") + SOURCE_BYTES), **metrics)


def _join_sources(rows: DataFrame, sources: Stored) -> DataFrame:
    """Beyond the replication limit this is a shuffle join, in which adaptive execution splits a dominant source."""
    return rows.join(
        hint_build_side(sources.rows, "broadcast", sources.metrics["size_bytes"]), "key"
    )

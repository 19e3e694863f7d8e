"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and vantage-point tree search.

The search reads each text once and never shuffles it. Fingerprints are deduplicated first, so a group of exact
duplicates covering a third of the corpus costs no more to search than a single document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, first, lit, struct

from edgewise.llm.tasks import apply_text_udf
from edgewise.llm.vantage import find_spanning_links
from edgewise.operators.components import label_connected_components
from edgewise.operators.edges import links
from edgewise.plans.scratch import Stored, store
from edgewise.plans.skew import skew_lookup_join
from edgewise.plans.strategies import hint_build_side

HASH_SEED = 42
VOTE_BATCH_SIZE = (1 << 16) - 1
IDENTITY_BYTES = 64


def simhash_fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a ``bigint`` SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts. Text with
    fewer than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = [
            _majority_bits(text.lower().split(), shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.packbits(bits).view(np.int64))

    return apply_text_udf(compute_fingerprints, "bigint", text)


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, VOTE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return 2 * bit_counts > num_shingles


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Fingerprints within Hamming distance ``max_distance`` (inclusive) are connected, and each connected component
    is identified by its smallest ``doc_id``. Null and blank texts are matched normally, using fingerprint 0.
    Duplicate rows are preserved and count towards the component size. ``component_id`` is null only if every id
    in the component is null. Only ``doc_id`` and ``text`` are read, and empty input yields an empty result.
    """
    fingerprints = store(
        docs.select(
            "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    grouped = skew_lookup_join(
        fingerprints, _components(fingerprints, "doc_id", max_distance), "fingerprint"
    )
    return grouped.selectExpr(
        "doc_id", "fingerprint", "first AS component_id", "size AS component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` component, preserving all columns.

    Keeps the row with the smallest ``doc_id``, nulls last. Ties are broken by a hash of the text, then
    arbitrarily. Texts are shuffled only if the list of rows to drop is too large to broadcast. That list is
    joined on row identity rather than fingerprint, so large duplicate groups do not skew the join.
    """
    row_key = expr(
        "named_struct('unnamed', doc_id IS NULL, 'id', doc_id, 'text', xxhash64(text))"
    ).alias("identity")
    fingerprints = store(
        docs.select(
            row_key, simhash_fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    canonical_keys = (
        _components(fingerprints, "identity", max_distance)
        .selectExpr("first AS identity")
        .distinct()
    )
    key_counts = (
        fingerprints.rows.groupBy("identity")
        .count()
        .join(canonical_keys.withColumn("stays", lit(True)), "identity", "left")
    )
    key_counts = key_counts.fillna(False, "stays")
    duplicates = store(
        key_counts.filter("NOT stays OR count > 1").drop("count"),
        repeated=count_if("stays"),
    )

    def join_docs(keys_df: DataFrame, how: str) -> DataFrame:
        packed = docs.select(row_key, struct("*").alias("row"))
        return packed.join(
            hint_build_side(keys_df, "broadcast", duplicates.count * IDENTITY_BYTES),
            "identity",
            how,
        )

    deduped = join_docs(duplicates.rows, "anti")
    if duplicates.metrics["repeated"]:
        deduped = deduped.union(
            join_docs(duplicates.rows.filter("stays"), "semi")
            .groupBy("identity")
            .agg(first("row"))
        )
    return deduped.select("row.*")


def _components(fingerprints: Stored, id_col: str, max_distance: int) -> DataFrame:
    """For each distinct ``fingerprint``, return its component's minimum ``id_col`` (as ``first``) and ``size``."""
    vertices = store(
        fingerprints.rows.groupBy("fingerprint").agg(
            F.min(id_col).alias("first"), count("*").alias("size")
        )
    )
    labels = label_connected_components(
        links(find_spanning_links(vertices, max_distance))
    ).toDF("fingerprint", "label")
    connected = store(vertices.rows.join(labels, "fingerprint"))
    component_stats = connected.rows.groupBy("label").agg(
        F.min("first").alias("lowest"), F.sum("size").alias("total")
    )
    merged = skew_lookup_join(connected, component_stats, "label").select(
        "fingerprint", "lowest", "total"
    )
    return vertices.rows.join(merged, "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(lowest, first) AS first",
        "coalesce(total, size) AS size",
    )

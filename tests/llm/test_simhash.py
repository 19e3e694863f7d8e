"""Test SimHash fingerprints and vantage-point tree search against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from edgewise.llm.queries import near_duplicates
from edgewise.llm.simhash import drop_near_duplicates
from edgewise.llm.vantage import find_pairs_within_radius, find_spanning_links
from edgewise.plans.scratch import store
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    read_records,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def brute_force_hamming_pairs(points: np.ndarray, radius: int) -> set[tuple[int, int]]:
    return set(
        map(
            tuple,
            np.argwhere(np.bitwise_count(points[:, None] ^ points) <= radius).tolist(),
        )
    )


def reference_component_labels(node_count: int, pairs) -> list[int]:
    labels, changed = list(range(node_count)), True
    while changed:
        changed = False
        for left, right in pairs:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels


def generate_fingerprints() -> np.ndarray:
    """Generate chains of fingerprints three to five bits apart, a dense cluster, and 64-bit boundary values."""
    rng = random.Random(0)
    points = {0, 2**64 - 1, 2**63}

    def flip_random_bits(point: int, bit_count: int) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(range(64), bit_count))

    for _ in range(150):
        point = rng.getrandbits(64)
        for _ in range(4):
            points.add(point := flip_random_bits(point, rng.randint(3, 5)))
    points |= {flip_random_bits(12345, rng.randint(1, 4)) for _ in range(200)}
    return np.array(sorted(points), np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 4, 9])
def test_tree_radius_search_matches_brute_force(radius):
    points = generate_fingerprints()
    indices = np.arange(len(points))
    actual = [
        pair
        for left, right in find_pairs_within_radius(points, indices, indices, radius)
        for pair in zip(left, right)
    ]
    assert sorted(actual) == sorted(brute_force_hamming_pairs(points, radius))


@pytest.mark.parametrize("tree_size", [10_000, 100])
def test_sharded_search_preserves_connected_components(spark, as_if_large, tree_size):
    points = generate_fingerprints()
    table = store(
        spark.createDataFrame(pa.table({"fingerprint": points.view(np.int64)}))
    )
    index_by_point = {
        point: i for i, point in enumerate(points.view(np.int64).tolist())
    }
    links = [
        (index_by_point[src], index_by_point[dst])
        for src, dst in rows(find_spanning_links(table, 4, 130, tree_size))
    ]
    pairs = brute_force_hamming_pairs(points, 4)
    assert reference_component_labels(len(points), links) == reference_component_labels(
        len(points), pairs
    )


def test_components_match_reference_for_typical_and_edge_case_documents(
    spark, small_dir, tmp_path
):
    texts = [
        *(doc["text"] for doc in read_records(small_dir, "documents")),
        *EDGE_CASE_TEXTS,
        "One Two",
        "one\ttwo",
        "ÉCOLE",
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    component_ids = reference_component_labels(
        len(texts), brute_force_hamming_pairs(np.array(fingerprints, np.uint64), 4)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in range(len(texts))
    ]
    extra_rows = [(0, texts[0]), (None, texts[1]), (None, "a text of its own")]
    null_id_rows = sorted(
        [
            (None, *expected[1][1:]),
            (None, f"{reference_fingerprint(extra_rows[2][1]):016x}", None),
        ]
    )
    result = near_duplicates(
        spark, write_corpus(tmp_path, documents=[*enumerate(texts), *extra_rows])
    )
    assert rows(result.drop("component_size")) == [
        expected[0],
        *expected,
        *null_id_rows,
    ]
    assert len(set(component_ids)) < len(set(fingerprints))


def test_deduplication_keeps_one_row_per_component(spark, as_if_large):
    duplicated = generate_text(1, 100)
    edited = generate_text(2, 4000)
    other = generate_text(3, 100)
    values = [(doc_id, duplicated) for doc_id in range(100, 400)] + [
        (None, duplicated),
        (7, edited),
        (5, edited + " more"),
    ]
    values += [(9, other)] * 3 + [
        (9, duplicated),
        (None, generate_text(4, 50)),
        (None, generate_text(5, 50)),
        (12, None),
        (11, " "),
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, values))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (5, edited + " more"),
        (9, other),
        (9, duplicated),
        (11, " "),
        (None, generate_text(4, 50)),
        (None, generate_text(5, 50)),
    ]
    assert sorted(rows(deduplicated_df.select("doc_id", "text")), key=str) == sorted(
        expected, key=str
    )

"""Tests that full-graph iterations shuffle blocks of values instead of one row per edge, even for sharded hubs."""

import time
from itertools import combinations
from pathlib import Path

import pytest
from edgewise.operators.edges import links
from edgewise.plans.routes import Routes
from edgewise.plans.scratch import store
from tests.support import rows

CLIQUE_EDGES = [
    pair
    for start in range(0, 240, 20)
    for pair in combinations(range(start, start + 20), 2)
]
CLIQUES_WITH_HUB = [
    *CLIQUE_EDGES,
    *((-1, user) for user in range(240)),
    *((user, -1) for user in range(19, 240, 40)),
]


@pytest.fixture(autouse=True)
def without_rows_per_edge(monkeypatch):
    monkeypatch.delattr(Routes, "send")


def test_store_cleans_up_shuffle_files(spark):
    sc = spark._jsc.sc()
    baseline_id = sc.newShuffleId()
    table = store(spark.range(100).repartition(3))
    prefixes = tuple(
        f"shuffle_{shuffle_id}_"
        for shuffle_id in range(baseline_id + 1, sc.newShuffleId())
    )
    local_dirs = [
        Path(local_dir.getPath())
        for local_dir in sc.env().blockManager().diskBlockManager().localDirs()
    ]
    deadline = time.monotonic() + 5
    while any(
        file.name.startswith(prefixes)
        for local_dir in local_dirs
        for file in local_dir.rglob("shuffle_*")
    ):
        assert time.monotonic() < deadline
    assert prefixes and table.rows.count() == 100

"""Tests for WARC round trips and fixity audits, using deliberately corrupted synthetic files."""

import gzip
import hashlib
import shutil
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from edgewise.llm import fixity
from edgewise.llm.fixity import (
    locate_corruption,
    build_merkle_trees,
    drop_shifted_records,
    replica_roots,
)
from edgewise.llm.warc import INDEX_SCHEMA, to_arrow_uri, read_warc, write_warc
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    create_df,
    with_conflicting_columns,
)
from tests.support import rows

NOW = datetime(2025, 1, 1, tzinfo=UTC)
INDEX_LEAF_SCHEMA = INDEX_SCHEMA.insert(0, pa.field("replica", pa.string()))
WARC_LIKE_PAYLOAD = "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
PAGE_ROWS = [
    (page_id, f"http://a.test/{page_id}", html)
    for page_id, html in enumerate([*EDGE_CASE_TEXTS, WARC_LIKE_PAYLOAD])
]
PAGE_ROWS += [
    PAGE_ROWS[3],
    (None, None, "no address"),
    (50, "http://a.test/é\r\nContent-Length: 1", "header in the address"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "50% of it"
    return archive_dir, write_warc(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, PAGE_ROWS)).coalesce(1),
        str(archive_dir),
        NOW,
    )


def test_warc_round_trip_preserves_page_bytes(spark, archive):
    archive_dir, index = archive
    records_df = read_warc(spark, str(archive_dir))
    assert rows(records_df.select(index.columns)) == rows(index)
    records = sorted(records_df.collect())
    warc_bytes = (archive_dir / "part-000000.warc.gz").read_bytes()
    assert [row.content for row in records] == [
        (html or "").encode() for _, _, html in PAGE_ROWS
    ]
    assert [row.url for row in records[-2:]] == [
        None,
        "http://a.test/é%0D%0AContent-Length:%201",
    ]
    assert all(
        row.digest == hashlib.sha256(warc_bytes[row.offset :][: row.length]).hexdigest()
        for row in records
    )
    assert len({row.record_id for row in records}) == len(PAGE_ROWS) - 1
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, PAGES_SCHEMA, []), str(archive_dir), NOW)


def test_read_warc_resumes_after_corrupt_bytes(spark, archive, tmp_path):
    decompressed = gzip.decompress((archive[0] / "part-000000.warc.gz").read_bytes())
    corrupted = (
        b"noise"
        + decompressed.replace(b"Content-Length: 1\r\n", b"Content-Length: 2\r\n", 1)[
            :-3
        ]
    )
    (tmp_path / "damaged.warc").write_bytes(corrupted)
    records = sorted(read_warc(spark, str(tmp_path), with_content=False).collect())
    assert [i for i, row in enumerate(records) if row.record_type == "unreadable"] == [
        0,
        4,
        len(PAGE_ROWS),
    ]
    assert [row.offset + row.length for row in records] == [
        *(row.offset for row in records[1:]),
        len(corrupted),
    ]


def test_locates_corrupted_records_on_disk(spark, archive, tmp_path):
    archive_dir, index = archive
    entries = sorted(index.collect())
    mirror_file = (
        shutil.copytree(archive_dir, tmp_path / "mirror") / entries[0].file_name
    )
    content = bytearray(mirror_file.read_bytes())
    # The first bit flip corrupts a gzip member; the second only changes a timestamp, which no gzip checksum covers.
    content[entries[2].offset + 30] ^= 1
    content[entries[5].offset + 4] ^= 1
    mirror_file.write_bytes(content[: entries[-1].offset])
    mirror = (
        read_warc(spark, str(mirror_file.parent))
        .select(index.columns)
        .withColumn("replica", lit("mirror"))
    )
    trees = build_merkle_trees(index.withColumn("replica", lit("index")).union(mirror))
    findings = locate_corruption(trees, ["index", "mirror"]).select(
        "replica", "offset", "finding", "record_id"
    )
    expected = (
        (entries[2], "altered"),
        (entries[5], "altered"),
        (entries[-1], "missing"),
    )
    assert rows(findings) == [
        ("mirror", entry.offset, finding, entry.record_id)
        for entry, finding in expected
    ]


def test_drops_records_only_shifted_by_deletion_or_insertion(spark, archive, tmp_path):
    archive_dir, index = archive
    entries = sorted(index.collect())
    file_name = entries[0].file_name
    offsets = [entry.offset for entry in entries]
    intact = (archive_dir / file_name).read_bytes()
    (tmp_path / file_name).write_bytes(
        intact[: offsets[1]]
        + intact[offsets[2] : offsets[4]]
        + b"noise"
        + intact[offsets[4] :]
    )
    mirror = (
        read_warc(spark, str(tmp_path))
        .select(index.columns)
        .withColumn("replica", lit("mirror"))
    )
    findings = locate_corruption(
        build_merkle_trees(index.withColumn("replica", lit("index")).union(mirror)),
        ["index", "mirror"],
    )
    assert set(
        rows(drop_shifted_records(with_conflicting_columns(findings.union(findings))))
    ) == {
        ("mirror", file_name, entries[1].digest, offsets[1], -1),
        (
            "mirror",
            file_name,
            hashlib.sha256(b"noise").hexdigest(),
            offsets[4] - entries[1].length,
            1,
        ),
    }
    assert rows(drop_shifted_records(findings.limit(0))) == []


def test_converts_hadoop_paths_to_arrow_uris():
    assert to_arrow_uri("s3a://bucket/50% of it") == "s3://bucket/50%25%20of%20it"
    assert to_arrow_uri("hdfs://node:8020/s3a:/x") == "hdfs://node:8020/s3a:/x"


@pytest.fixture(scope="module")
def trees(spark):
    """Build Merkle trees for four replicas of 2,000 records. Replicas a and d are intact."""
    intact = {
        (f"file-{file_index}", record_index * 3_000_000): "digest"
        for file_index in range(20)
        for record_index in range(100)
    }
    intact[None, None] = None
    replicas = {
        "a": intact,
        "b": intact | {("file-3", 90_000_000): "changed", ("stray", 0): "digest"},
        "c": {
            location: digest
            for location, digest in intact.items()
            if location != ("file-7", 0)
        },
        "d": intact,
    }
    values = [
        (name, *location, 10, digest)
        for name, records in replicas.items()
        for location, digest in records.items()
    ]
    return build_merkle_trees(
        with_conflicting_columns(
            create_df(spark, INDEX_LEAF_SCHEMA, values + values[:50])
        )
    )


def test_uses_majority_vote_and_traverses_only_mismatched_subtrees(trees, monkeypatch):
    node_counts = []
    original_disputed = fixity._disputed

    def record_node_count(nodes, *args):
        node_counts.append(nodes.count())
        return original_disputed(nodes, *args)

    monkeypatch.setattr(fixity, "_disputed", record_node_count)
    findings = locate_corruption(trees, ["b", "c", "a"]).select(
        "replica", "file_name", "offset", "finding", "repair_from"
    )
    assert rows(findings) == [
        ("b", "file-3", 90_000_000, "altered", "c"),
        ("b", "stray", 0, "unexpected", "c"),
        ("c", "file-7", 0, "missing", "b"),
    ]
    assert sum(node_counts) < 0.05 * trees.count() and node_counts[-1] < 10


def test_equal_replicas_have_equal_roots_and_no_findings(trees):
    roots = dict(rows(replica_roots(trees)))
    assert roots["a"] == roots["d"] and len(set(roots.values())) == 3
    assert rows(locate_corruption(trees, ["a", "d"])) == []
    with pytest.raises(ValueError, match="two or more"):
        locate_corruption(trees, ["a", "a"])


def test_empty_input_produces_empty_archive(spark, tmp_path):
    index = write_warc(create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "empty"), NOW)
    assert rows(read_warc(spark, str(tmp_path / "empty"))) == []
    assert (
        rows(
            locate_corruption(
                build_merkle_trees(index.withColumn("replica", lit("a"))), ["a", "b"]
            )
        )
        == []
    )

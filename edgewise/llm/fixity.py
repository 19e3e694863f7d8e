"""Fixity audits of replicated archives using Merkle trees (Merkle, 1987).

The leaves of a replica's tree are its records. Higher levels cover increasingly wide file offset ranges, then
files, then hash buckets of files, then the root. The structure depends only on file names and offsets, so a missing
record affects only its own branch and each site can build its tree independently. If the roots match, the audit
ends immediately; otherwise only the children of mismatched nodes are compared, level by level.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from edgewise.functions.numbers import total
from edgewise.plans.scratch import store
from edgewise.plans.strategies import hint_build_side

# Expressions for the file name and position of a node's parent, for each level from the leaves up: ranges of
# 64 KiB, 4 MiB and 256 MiB, the file, one of 4,096 hash buckets, and the root.
PARENTS = (
    ("file_name", "shiftright(position, 16)"),
    ("file_name", "shiftright(position, 6)"),
    ("file_name", "shiftright(position, 6)"),
    ("file_name", "0L"),
    ("''", "pmod(xxhash64(file_name), 4096)"),
    ("''", "0L"),
)
ROOT_LEVEL = len(PARENTS)
NODE_BYTES = 48


def build_merkle_trees(records: DataFrame) -> DataFrame:
    """Build each replica's tree as node rows: ``level``, ``replica``, ``file_name``, ``position`` and ``digest``.

    ``records`` must have ``replica`` and the index columns of ``edgewise.llm.warc``. Leaves (level 0) keep ``length``,
    ``record_id`` and ``url``. Write the result partitioned by ``level`` to reuse it in later audits. Duplicate rows
    count once, a null file name or digest is treated as empty and a null offset as -1. Other columns are ignored.
    """
    leaves = records.selectExpr(
        "replica",
        "coalesce(file_name, '') AS file_name",
        "coalesce(offset, -1L) AS position",
        "coalesce(digest, '') AS digest",
        "length",
        "record_id",
        "url",
    )
    levels = [store(leaves).rows]
    children_json = to_json(
        sort_array(collect_set(struct("file_name", "position", "digest")))
    )
    for level in range(ROOT_LEVEL):
        digest = sha2(concat(lit(f"{level + 1}:"), children_json), 256).alias("digest")
        parents = levels[-1].groupBy("replica", _parent_key(level)).agg(digest)
        levels.append(store(parents.select("replica", "parent.*", "digest")).rows)
    numbered_levels = (
        nodes.select(lit(level).alias("level"), "*")
        for level, nodes in enumerate(levels)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), numbered_levels
    )


def replica_roots(trees: DataFrame) -> DataFrame:
    """Return the root ``digest`` of each ``replica``, covering all its bytes. Replicas without records are omitted."""
    return trees.filter(col("level") == ROOT_LEVEL).select("replica", "digest")


def locate_corruption(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return a row for each location where one of ``replicas`` loses the vote; ties go to the earliest listed.

    The columns are ``replica``, ``file_name``, ``offset``, ``length``, ``finding`` (``altered``, ``missing`` or
    ``unexpected``), ``record_id``, ``url``, ``expected_digest``, ``found_digest`` and ``repair_from`` (a replica
    with the most common version). A listed replica without nodes is treated as missing every record. The result
    is empty if all replicas match, including when all are empty.
    """
    if len(set(replicas)) != len(replicas) or len(replicas) < 2:
        raise ValueError("an audit compares two or more differently named replicas")
    nodes = trees.filter(col("level") == ROOT_LEVEL)
    for level in reversed(range(ROOT_LEVEL)):
        parents = _disputed(nodes, replicas, "digest").select(
            struct("file_name", "position").alias("parent")
        )
        mismatched = store(
            parents, size_bytes=total(octet_length("parent.file_name") + NODE_BYTES)
        )
        if not mismatched.count:
            nodes = trees.limit(0)
            break
        children = trees.filter(col("level") == level).select("*", _parent_key(level))
        nodes = children.join(
            hint_build_side(mismatched.rows, "auto", mismatched.metrics["size_bytes"]),
            "parent",
            "semi",
        )
    return _find_mismatches(
        _disputed(nodes, replicas, "digest", "length", "record_id", "url"), replicas
    )


def drop_shifted_records(findings: DataFrame) -> DataFrame:
    """Summarize the findings of ``locate_corruption``, excluding records that only moved within their file.

    An insertion or deletion shifts all later records, so each is reported missing at one offset and found at another.
    These pairs cancel out. Each row has ``replica``, ``file_name``, a ``digest``, its first mismatched ``offset``,
    and the replica's ``surplus`` of copies: negative for missing data, positive for unexpected data. Duplicate
    findings count once, other columns are ignored, and empty input returns no rows.
    """
    signed_digests = findings.selectExpr(
        "replica",
        "file_name",
        "offset",
        "stack(2, expected_digest, -1, found_digest, 1) AS (digest, sign)",
    )
    by_digest = (
        signed_digests.filter("digest IS NOT NULL")
        .distinct()
        .groupBy("replica", "file_name", "digest")
    )
    return by_digest.agg(
        F.min("offset").alias("offset"), F.sum("sign").alias("surplus")
    ).filter("surplus <> 0")


def _parent_key(level: int) -> Column:
    file_name, position = PARENTS[level]
    return expr(
        f"named_struct('file_name', {file_name}, 'position', {position})"
    ).alias("parent")


def _disputed(nodes: DataFrame, replicas: Sequence[str], *fields: str) -> DataFrame:
    """Return the locations where digests differ, with one ``versions`` entry per replica (null if it has no node)."""
    versions = array(
        *(F.max(when(col("replica") == name, struct(*fields))) for name in replicas)
    )
    locations = nodes.groupBy("file_name", "position").agg(versions.alias("versions"))
    return locations.filter(size(array_distinct("versions.digest")) > 1)


def _find_mismatches(locations: DataFrame, replicas: Sequence[str]) -> DataFrame:
    replica_names = array(*map(lit, replicas))
    digests = col("versions.digest")
    votes = transform(
        digests,
        lambda digest: size(F.filter(digests, lambda other: digest.eqNullSafe(other))),
    )
    with_winner = locations.withColumn(
        "winner", array_position(votes, array_max(votes)).cast("int") - 1
    )
    comparisons = with_winner.select(
        "*",
        get("versions", "winner").alias("expected"),
        posexplode("versions").alias("number", "found"),
    )
    finding_sql = "CASE WHEN found IS NULL THEN 'missing' WHEN expected IS NULL THEN 'unexpected' ELSE 'altered' END"
    record = coalesce("expected", "found")
    return comparisons.filter("NOT found.digest <=> expected.digest").select(
        get(replica_names, "number").alias("replica"),
        "file_name",
        col("position").alias("offset"),
        record["length"].alias("length"),
        expr(finding_sql).alias("finding"),
        record["record_id"].alias("record_id"),
        record["url"].alias("url"),
        col("expected.digest").alias("expected_digest"),
        col("found.digest").alias("found_digest"),
        get(replica_names, "winner").alias("repair_from"),
    )

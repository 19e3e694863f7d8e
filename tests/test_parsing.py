"""Tests for parsing text records. The malformed lines are synthetic."""

from edgewise.operators.followers import follower_counts
from edgewise.operators.parsing import parse_edge_lines, parse_follower_lines
from tests.support import rows, create_table_df

EDGE_LINE_CASES = {
    "1,2": (1, 2, None),
    "+1,-02,x,y": (1, -2, None),
    "1,3000000000": (1, 3_000_000_000, None),
    "": (None, None, "blank"),
    "  ": (None, None, "blank"),
    "\t": (None, None, "missing_field"),
    "1,": (None, None, "missing_field"),
    "1,,3": (None, None, "missing_field"),
    "1,2 ": (None, None, "not_integer"),
    "1,2 3,4": (None, None, "not_integer"),
    "99999999999999999999,x": (None, None, "not_integer"),
    "1,9223372036854775808": (None, None, "overflow"),
}

FOLLOWER_LINE_CASES = {
    "1,2 3,4,x ": [("2", None), ("4", None)],
    " 1,02": [(None, "empty"), ("02", None)],
    "": [(None, "empty")],
    " ": [],
    "1 1, 1,,": [
        (None, "no_comma"),
        (None, "no_followed_user"),
        (None, "no_followed_user"),
    ],
    ",2 1,,3 src,dst": [("2", None), ("", None), ("dst", None)],
}


def create_lines_df(spark, lines):
    return create_table_df(
        spark,
        "edge_lines",
        [(line_id, "file", line) for line_id, line in enumerate(lines)],
    )


def test_parse_edge_lines(spark):
    parsed = rows(
        parse_edge_lines(create_lines_df(spark, EDGE_LINE_CASES)).select(
            "line", "src", "dst", "reason"
        )
    )
    assert {line: tuple(fields) for line, *fields in parsed} == EDGE_LINE_CASES


def test_string_ids_preserve_original_formatting(spark):
    assert rows(
        parse_edge_lines(create_lines_df(spark, ["+1,02"]), "string").select(
            "src", "dst"
        )
    ) == [("+1", "02")]


def test_parse_follower_lines(spark):
    tokens_df = parse_follower_lines(
        create_lines_df(spark, FOLLOWER_LINE_CASES)
    ).select("line_id", "token_no", "dst", "reason")
    assert rows(tokens_df) == [
        (line_id, token_no, *token)
        for line_id, expected in enumerate(FOLLOWER_LINE_CASES.values())
        for token_no, token in enumerate(expected, 1)
    ]


def test_start_value_is_applied_per_split_not_per_partition(spark):
    edges_df = spark.sql(
        "VALUES (1, 2, 0), (3, 2, 0), (2, 3, 0), (1, 2, 1), (4, 4, 1)"
    ).toDF("src", "dst", "file")
    edges_df = edges_df.repartition(5)
    assert rows(follower_counts(edges_df)) == [(2, 3), (3, 1), (4, 1)]
    assert rows(follower_counts(edges_df, start_value=10)) == [
        (2, 13),
        (3, 11),
        (4, 11),
    ]
    assert rows(follower_counts(edges_df, start_value=10, split="file")) == [
        (2, 23),
        (3, 11),
        (4, 11),
    ]

"""End-to-end tests that run the jobs through the CLI. The malformed lines are synthetic."""

import csv

import pytest

from edgewise.cli import main
from edgewise.jobs.capped import count_triangles
from edgewise.jobs.follower_count import count_followers
from edgewise.plans import scratch
from edgewise.queries import named_queries
from edgewise.sources.text import read_lines
from edgewise.streaming.files import TriangleCount
from tests.support import (
    Interrupted,
    interrupted_commit,
    list_part_files,
    rows,
    write_files,
    read_output_lines,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def tokens(tmp_path):
    return write_files(
        tmp_path / "tokens",
        {"a.txt": ["1,2 3,2", "2,3 oops"], "b 100%+.txt": ["1,2 4,4 ", "5,"]},
    )


@pytest.fixture
def edges(tmp_path):
    files = {
        "a.csv": ["1,2,web", "2,3", "src,dst", "2,03"],
        "b.csv": ["3,1", "+1,-7", "2,10", "10,1", "99999,x"],
    }
    return write_files(tmp_path / "edges", files)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize("variant", ["RDDG", "RDDR", "RDDA"])
def test_rdd_follower_counts(spark, tokens, output, variant):
    assert main(["followers", tokens, output, variant]) == 0
    assert read_output_lines(output) == ["(2,3)", "(3,1)", "(4,1)"]
    assert rows(spark.read.parquet(f"{output}-rejected")) == [
        ("a.txt", "oops", "no_comma", 1),
        ("b 100%+.txt", "5,", "no_followed_user", 1),
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ([], ["(2,23)", "(3,11)", "(4,11)"]),
        (["--start-value", "0"], ["(2,3)", "(3,1)", "(4,1)"]),
    ],
)
def test_fold_follower_counts_apply_start_value(tokens, output, options, expected):
    assert main(["followers", tokens, output, "RDDF", *options]) == 0
    assert read_output_lines(output) == expected


def test_dataset_follower_counts_write_csv_and_print_preview(tokens, output, capsys):
    assert main(["followers", tokens, output, "DSET"]) == 0
    assert len(list_part_files(output)) == 1
    assert read_output_lines(output) == ["2,3", "3,1", "4,1"]
    assert "|user_id|followers|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "cap", "job_type", "expected"),
    [
        ("triangles", "10", "RDD", ["(RDD Reduce Join,1)"]),
        ("triangles", "11", "DF", ["(DF Reduce Join,2)"]),
        ("triangles-replicated", "none", "RDD", ["(RDD Replicated Join,2)"]),
        ("triangles-replicated", "10", "DF", ["(DF Replicated Join,1)"]),
        ("triangles", "3", "DF", []),
    ],
)
def test_triangle_counts(spark, edges, output, command, cap, job_type, expected):
    assert main([command, edges, output, cap, job_type]) == 0
    assert len(list_part_files(output)) == 1
    assert read_output_lines(output) == expected
    assert rows(spark.read.parquet(f"{output}-rejected")) == [
        ("a.csv", "src,dst", "not_integer"),
        ("b.csv", "99999,x", "not_integer"),
    ]


def test_export_preserves_raw_lines_and_can_overwrite_its_input(edges, output):
    expected = ["+1,-7", "1,2,web", "2,03", "2,3", "3,1"]
    assert main(["export", edges, output, "10"]) == 0
    assert (len(list_part_files(output)), read_output_lines(output)) == (2, expected)
    assert (
        main(["export", output, output, "10", "--single-file", "--strict", "--replace"])
        == 0
    )
    assert (len(list_part_files(output)), read_output_lines(output)) == (1, expected)


JOBS = [
    ["followers", "RDDR"],
    ["triangles", "10", "DF"],
    ["triangles-replicated", "10", "RDD"],
    ["export", "10"],
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job[0])
def test_strict_mode_fails_without_writing_output(
    tokens, output, tmp_path, capsys, job
):
    assert main([job[0], tokens, output, *job[1:], "--strict"]) == 1
    assert "invalid record" in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["tokens"]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job[0])
def test_fails_if_output_exists(edges, tmp_path, capsys, job):
    existing_output = write_files(tmp_path / "output", {"part-0": ["earlier"]})
    assert main([job[0], edges, existing_output, *job[1:]]) == 1
    assert "already exists" in capsys.readouterr().err
    assert read_output_lines(existing_output) == ["earlier"]


@pytest.mark.parametrize("failing_move", [1, 2])
def test_failed_run_cleans_up_and_can_be_retried(
    spark, tokens, output, tmp_path, failing_move
):
    with interrupted_commit(failing_move), pytest.raises(Interrupted):
        count_followers(spark, tokens, output)
    assert [path.name for path in tmp_path.iterdir()] == ["tokens"]
    assert count_followers(spark, tokens, output) == 2


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job[0])
def test_job_runs_without_checkpoint_dir(edges, output, tmp_path, monkeypatch, job):
    monkeypatch.setattr(scratch, "_checkpoint_folder", lambda spark: None)
    monkeypatch.delattr(scratch, "shared_folder")
    assert main([job[0], edges, output, *job[1:]]) == 0
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "edges",
        "output",
        "output-rejected",
    ]


def test_accepts_comma_separated_input_paths(spark, tokens, output, tmp_path):
    extra_dir = write_files(
        tmp_path / "again", {"a.txt": ["9,2"], "b.txt": ["9,9"], "c.txt": ["9,8"]}
    )
    assert main(["followers", f"{tokens},{extra_dir}/{{a,b}}.txt", output, "RDDF"]) == 0
    assert read_output_lines(output) == ["(2,34)", "(3,11)", "(4,11)", "(9,11)"]
    assert rows(
        read_lines(spark, write_files(tmp_path / "one,name", {"a": ["1,2"]}))
    ) == [("a", "1,2")]


def test_replace_backs_up_previous_output(tokens, tmp_path):
    existing_output = write_files(tmp_path / "output", {"part-0": ["earlier"]})
    assert main(["followers", tokens, existing_output, "RDDR", "--replace"]) == 0
    assert read_output_lines(existing_output) == ["(2,3)", "(3,1)", "(4,1)"]
    assert [
        read_output_lines(backup) for backup in tmp_path.glob(".output.replaced-*")
    ] == [["earlier"]]


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["followers", "in", "out"],
        ["followers", "in", "out", "RDDX"],
        ["triangles", "in", "out", "many", "DF"],
        ["triangles", "in", "out", "10", "SQL"],
        ["export", "in", "out", "10", "extra"],
        ["query", "no_such_query", "in"],
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_job_functions_reject_invalid_arguments(spark, edges, output):
    with pytest.raises(ValueError, match="unknown variant"):
        count_followers(spark, edges, output, "rddr")
    with pytest.raises(ValueError, match="unknown type"):
        count_triangles(spark, edges, output, 10, "SQL")
    with pytest.raises(ValueError, match="64-bit integer"):
        count_triangles(spark, edges, output, 2**63)


def test_reports_missing_input(tmp_path, output, capsys):
    assert main(["export", str(tmp_path / "nowhere"), output, "10"]) == 1
    assert main(["load", str(tmp_path / "nowhere"), output]) == 1
    assert capsys.readouterr().err.count("does not exist") == 2


def test_named_queries_can_be_listed_and_run(spark, small_dir, output, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(named_queries())
    assert main(["query", "follower_preview", small_dir, output]) == 0
    assert spark.read.parquet(output).count() == 20


def test_merge_is_idempotent_across_runs(odd_dir, output, capsys):
    command = ["merge", f"{odd_dir}/follow_events.parquet", output]
    assert (
        main([*command, "--snapshot", f"{odd_dir}/follow_edges.parquet"])
        == main(command)
        == 0
    )
    first_report, rerun_report = capsys.readouterr().out.splitlines()
    assert first_report != rerun_report == "0 pair(s) inserted, 0 updated, 0 deleted"


def test_stream_processes_available_files(spark, edges, output):
    assert main(["stream", "triangle-count", edges, output]) == 0
    assert rows(TriangleCount(spark, output).result()) == [(7, 9, 3)]

"""Command-line interface. See ``python -m edgewise --help``."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from edgewise.jobs.capped import count_triangles, export_capped_edges
from edgewise.jobs.crawls import merge_crawls
from edgewise.jobs.derived import write_shards
from edgewise.jobs.follower_count import FOLD_START_VALUE, VARIANTS, count_followers
from edgewise.jobs.loading import EdgeTable
from edgewise.jobs.merging import CurrentFollowerCounts
from edgewise.queries import named_queries
from edgewise.session import build_session, local_session
from edgewise.sources.sinks import OutputFolder
from edgewise.sources.tables import EVENTS_SCHEMA, stream_events
from edgewise.sources.text import stream_lines
from edgewise.streaming import events, files

FILE_STREAMS = {
    "follower-counts": files.FollowerCounts,
    "edge-ingest": files.EdgeIngest,
    "triangle-count": files.TriangleCount,
}
EVENT_STREAMS = {
    "follow-state": events.FollowState,
    "hourly-follows": events.HourlyFollows,
    "trending-accounts": events.TrendingAccounts,
    "follow-sprees": events.FollowSprees,
    "follow-backs": events.FollowBacks,
    "triangle-closures": events.TriangleClosures,
}


def cap(text: str) -> int | None:
    return None if text == "none" else int(text)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="edgewise", description="Follower-graph analytics on Spark."
    )
    parser.add_argument(
        "--local", action="store_true", help="size the session for this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_text_job_parser(
        name: str, summary: str, **defaults
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(name, help=summary, description=summary)
        job_parser.add_argument(
            "input_folder",
            help="a folder, file or pattern, or several separated by commas",
        )
        job_parser.add_argument("output_folder")
        job_parser.add_argument(
            "--strict", action="store_true", help="fail on any invalid record"
        )
        job_parser.add_argument(
            "--replace", action="store_true", help="replace an existing output folder"
        )
        job_parser.add_argument(
            "--rejects-folder",
            help="where invalid records go (default: OUTPUT-rejected)",
        )
        job_parser.set_defaults(run=_run_text_input_job, **defaults)
        return job_parser

    def add_capped_job_parser(
        name: str, summary: str, **defaults
    ) -> argparse.ArgumentParser:
        job_parser = add_text_job_parser(name, summary, **defaults)
        job_parser.add_argument(
            "cap", type=cap, help="keep ids strictly below this number, or 'none'"
        )
        return job_parser

    followers = add_text_job_parser(
        "followers", "count each user's followers", job=count_followers
    )
    followers.add_argument(
        "variant",
        choices=VARIANTS,
        help="RDDF adds a start value per file; DSET writes CSV",
    )
    followers.add_argument(
        "--start-value",
        type=int,
        default=FOLD_START_VALUE,
        help="what RDDF adds per file",
    )

    for name, replicated, summary in (
        ("triangles", False, "count directed triangles with shuffle joins"),
        (
            "triangles-replicated",
            True,
            "count directed triangles with replicated adjacency lists",
        ),
    ):
        triangles = add_capped_job_parser(
            name, summary, job=count_triangles, replicated=replicated
        )
        triangles.add_argument(
            "job_type",
            choices=("RDD", "DF"),
            help="decides the label of the result line",
        )

    export = add_capped_job_parser(
        "export", "copy the edge lines below a cap", job=export_capped_edges
    )
    export.add_argument(
        "--single-file", action="store_true", help="write one file instead of many"
    )

    add_text_job_parser(
        "merge-crawls",
        "merge crawls into one edge list without repeats",
        job=merge_crawls,
    )

    shard = subparsers.add_parser(
        "shard", help="store a Parquet edge table as shards with few links between them"
    )
    shard.add_argument("edges_folder")
    shard.add_argument("output_folder")
    shard.add_argument("shards", type=int)
    shard.add_argument("--replace", action="store_true", help="replace existing shards")
    shard.set_defaults(run=_run_shard)

    load = subparsers.add_parser("load", help="load new edge files into a stored table")
    load.add_argument("input_folder")
    load.add_argument("table_folder")
    load.set_defaults(run=_run_load)

    merge = subparsers.add_parser(
        "merge", help="merge follow events into stored edges and follower counts"
    )
    merge.add_argument("events_folder")
    merge.add_argument("table_folder")
    merge.add_argument(
        "--snapshot", help="Parquet edges to start from; needed on the first run"
    )
    merge.set_defaults(run=_run_merge)

    stream = subparsers.add_parser(
        "stream", help="bring a streaming job's tables up to date"
    )
    stream.add_argument("name", choices=[*FILE_STREAMS, *EVENT_STREAMS])
    stream.add_argument("input_folder")
    stream.add_argument("job_folder")
    stream.add_argument(
        "--interval", help="keep running with a batch this often, such as '1 minute'"
    )
    stream.add_argument(
        "--snapshot",
        help="Parquet edges for triangle-closures; needed on the first run",
    )
    stream.set_defaults(run=_run_stream)

    query = subparsers.add_parser(
        "query", help="run a named query on a folder of Parquet tables"
    )
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="see the 'list' command"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "output_folder",
        nargs="?",
        help="write Parquet here instead of showing the first rows",
    )
    query.add_argument(
        "--replace", action="store_true", help="replace an existing output folder"
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the named queries").set_defaults(run=None)
    return parser


def _run_text_input_job(
    spark: SparkSession, job: Callable[..., int], **arguments
) -> None:
    print(f"{job(spark, **arguments)} invalid record(s) set aside")


def _run_shard(
    spark: SparkSession,
    edges_folder: str,
    output_folder: str,
    shards: int,
    replace: bool,
) -> None:
    write_shards(
        spark.read.parquet(edges_folder), output_folder, shards, replace=replace
    )


def _run_load(spark: SparkSession, input_folder: str, table_folder: str) -> None:
    print(
        f"{len(EdgeTable(spark, table_folder).load(input_folder))} new file(s) loaded"
    )


def _run_merge(
    spark: SparkSession, events_folder: str, table_folder: str, snapshot: str | None
) -> None:
    target = CurrentFollowerCounts(spark, table_folder)
    if snapshot:
        target.load_snapshot(spark.read.parquet(snapshot))
    report = target.merge(spark.read.schema(EVENTS_SCHEMA).parquet(events_folder))
    print(
        f"{report.inserted} pair(s) inserted, {report.updated} updated, {report.deleted} deleted"
    )


def _run_stream(
    spark: SparkSession,
    name: str,
    input_folder: str,
    job_folder: str,
    interval: str | None,
    snapshot: str | None,
) -> None:
    if name in FILE_STREAMS:
        job = FILE_STREAMS[name](spark, job_folder)
        source = stream_lines(spark, input_folder)
    else:
        job = EVENT_STREAMS[name](spark, job_folder)
        source = stream_events(spark, input_folder)
    if snapshot:
        if not isinstance(job, events.TriangleClosures):
            raise ValueError(f"{name} takes no snapshot")
        job.load_snapshot(spark.read.parquet(snapshot))
    job.start(source, interval).awaitTermination()
    job.result().show()


def _run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_folder: str | None,
    replace: bool,
) -> None:
    if output_folder:
        OutputFolder(spark, output_folder, replace).write_table(
            named_queries()[name](spark, data_dir)
        )
    else:
        named_queries()[name](spark, data_dir).show()


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(build_parser().parse_args(argv))
    handler = arguments.pop("run")
    is_local = arguments.pop("local")
    if handler is None:
        for name, query_fn in named_queries().items():
            print(f"{name}: {query_fn.__doc__.splitlines()[0]}")
        return 0
    spark = SparkSession.getActiveSession() or (
        local_session if is_local else build_session
    )("edgewise")
    try:
        handler(spark, **arguments)
    except (
        ValueError,
        RuntimeError,
        FileExistsError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        print(f"edgewise: {error}", file=sys.stderr)
        return 1
    return 0

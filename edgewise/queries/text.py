"""Queries on the archived text files ``edge_lines`` and ``follower_lines``."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.jobs.capped import count_triangles, export_capped_edges
from edgewise.jobs.crawls import MERGED_SCHEMA, merge_crawls
from edgewise.jobs.follower_count import count_followers
from edgewise.jobs.loading import EdgeTable
from edgewise.operators import parsing, profiles
from edgewise.plans.scratch import allocate_scratch_folder
from edgewise.queries.sql_views import EDGES, PARSED_LINES, TOKENS, WALKS
from edgewise.sources.replay import restore_files
from edgewise.sources.sinks import read_csv, read_tuples
from edgewise.sources.tables import read_edges, read_table
from edgewise.sources.text import read_lines


def _prepare_job_folders(
    spark: SparkSession, data_dir: str, archive: str
) -> tuple[str, str]:
    """Restore the archive as text files and return the job's input and output paths."""
    return (
        restore_files(read_table(spark, data_dir, archive)),
        f"{allocate_scratch_folder(spark, 'job')}/output",
    )


def _read_parsed_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_edge_lines(read_table(spark, data_dir, "edge_lines"))


def _read_parsed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_follower_lines(read_table(spark, data_dir, "follower_lines"))


def follower_count_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count followers from text files and write ``(user,count)`` lines."""
    input_path, output_path = _prepare_job_folders(spark, data_dir, "follower_lines")
    count_followers(spark, input_path, output_path, "RDDR")
    return read_tuples(spark, output_path, "user_id", "followers")


FOLLOWER_COUNT_TEXT_JOB_SQL = f"""WITH {TOKENS}
SELECT dst AS user_id, count(*) AS followers, '(' || dst || ',' || count(*) || ')' AS line FROM valid GROUP BY dst"""


def follower_count_fold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count followers from text files, adding 10 for every file in which the user is followed."""
    input_path, output_path = _prepare_job_folders(spark, data_dir, "follower_lines")
    count_followers(spark, input_path, output_path, "RDDF")
    return read_tuples(spark, output_path, "user_id", "followers").drop("line")


FOLLOWER_COUNT_FOLD_JOB_SQL = f"""WITH {TOKENS}
SELECT dst AS user_id, count(*) + 10 * count(DISTINCT file_name) AS followers FROM valid GROUP BY dst"""


def follower_count_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count followers from text files, print a preview and write a single CSV file."""
    input_path, output_path = _prepare_job_folders(spark, data_dir, "follower_lines")
    count_followers(spark, input_path, output_path, "DSET")
    return read_csv(spark, output_path, "user_id string, followers bigint")


FOLLOWER_COUNT_CSV_JOB_SQL = f"WITH {TOKENS} SELECT dst AS user_id, count(*) AS followers FROM valid GROUP BY dst"

_CAPPED_WALKS = f"""{PARSED_LINES},
edges AS (SELECT src_text AS src, dst_text AS dst FROM valid WHERE valid.src < 10000 AND valid.dst < 10000),
{WALKS}"""


def triangle_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-based triangle count job on ids below 10000 using shuffle joins."""
    input_path, output_path = _prepare_job_folders(spark, data_dir, "edge_lines")
    count_triangles(spark, input_path, output_path, job_type="DF")
    return read_tuples(spark, output_path, "label", "triangles").drop("line")


TRIANGLE_COUNT_JOB_SQL = f"""WITH {_CAPPED_WALKS}
SELECT 'DF Reduce Join' AS label, count(*) // 3 AS triangles FROM walks HAVING count(*) > 0"""


def triangle_count_replicated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-based triangle count job on ids below 10000 using broadcast adjacency lists."""
    input_path, output_path = _prepare_job_folders(spark, data_dir, "edge_lines")
    count_triangles(spark, input_path, output_path, job_type="RDD", replicated=True)
    return read_tuples(spark, output_path, "label", "triangles").drop("line")


TRIANGLE_COUNT_REPLICATED_JOB_SQL = f"""WITH {_CAPPED_WALKS}
SELECT 'RDD Replicated Join' AS label, count(*) // 3 AS triangles FROM walks HAVING count(*) > 0"""


def capped_edge_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw edge lines in which both ids are below 10000."""
    input_path, output_path = _prepare_job_folders(spark, data_dir, "edge_lines")
    export_capped_edges(spark, input_path, output_path)
    return read_lines(spark, output_path).select("line")


CAPPED_EDGE_EXPORT_SQL = (
    f"WITH {PARSED_LINES} SELECT line FROM valid WHERE src < 10000 AND dst < 10000"
)


def edge_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each edge file exactly once into a typed table, quarantining invalid lines."""
    input_path, output_path = _prepare_job_folders(spark, data_dir, "edge_lines")
    table = EdgeTable(spark, output_path)
    table.load(input_path)
    return table.edges()


EDGE_TABLE_LOAD_SQL = f"WITH {PARSED_LINES} SELECT file_name, src, dst FROM valid"


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of edge files with the jobs' text reader, returning each line with its file name."""
    return read_lines(spark, restore_files(read_table(spark, data_dir, "edge_lines")))


SCAN_TEXT_LINES_SQL = "SELECT file_name, line FROM edge_lines"


def parse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid edge line into numeric ``src`` and ``dst`` ids."""
    return parsing.get_valid_records(_read_parsed_edge_lines(spark, data_dir)).select(
        "line_id", "src", "dst"
    )


PARSE_EDGES_SQL = f"WITH {PARSED_LINES} SELECT line_id, src, dst FROM valid"


def edge_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edge lines that would fail in strict mode, with the rejection reason."""
    return parsing.get_rejected_records(_read_parsed_edge_lines(spark, data_dir))


EDGE_LINE_REJECTS_SQL = f"""WITH {PARSED_LINES}
SELECT line_id, file_name, line, reason FROM parsed WHERE reason IS NOT NULL"""


def edge_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each edge file so that corrupt files in a crawl can be identified and fetched again."""
    return parsing.file_report(_read_parsed_edge_lines(spark, data_dir))


EDGE_FILE_REPORT_SQL = f"""WITH {PARSED_LINES}
SELECT file_name, count(*) AS lines, count(reason) AS rejected, count(reason) / count(*) AS rejected_share,
    count(*) FILTER (reason IS NULL AND src = dst) AS self_follows,
    min(least(src, dst)) FILTER (reason IS NULL) AS lowest_id,
    max(greatest(src, dst)) FILTER (reason IS NULL) AS highest_id
FROM parsed GROUP BY file_name"""


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split follower lines into tokens, including invalid ones."""
    return parsing.tokenize_lines(read_table(spark, data_dir, "follower_lines")).drop(
        "file_name"
    )


TOKENIZE_LINES_SQL = f"WITH {TOKENS} SELECT line_id, token_no, token FROM tokens"


def follower_token_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the follower tokens that would fail in strict mode, with their position and rejection reason."""
    rejected_tokens = parsing.get_rejected_records(_read_parsed_tokens(spark, data_dir))
    return rejected_tokens.select("line_id", "token_no", "file_name", "token", "reason")


FOLLOWER_TOKEN_REJECTS_SQL = f"""WITH {TOKENS}
SELECT line_id, token_no, file_name, token,
    CASE WHEN token = '' THEN 'empty' WHEN contains(token, ',') THEN 'no_followed_user' ELSE 'no_comma' END AS reason
FROM tokens WHERE NOT regexp_matches(token, ',[^,]')"""


def follower_lines_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode multi-edge lines into one row per edge, preserving ids as raw strings."""
    return parsing.get_valid_records(_read_parsed_tokens(spark, data_dir)).select(
        "line_id", "token_no", "src", "dst"
    )


FOLLOWER_LINES_UNPACK_SQL = (
    f"WITH {TOKENS} SELECT line_id, token_no, src, dst FROM valid"
)


def crawl_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edges whose row counts differ between the edge files and the typed snapshot."""
    return profiles.reconcile(
        _read_parsed_edge_lines(spark, data_dir), read_edges(spark, data_dir)
    )


CRAWL_RECONCILIATION_SQL = f"""WITH {PARSED_LINES}, {EDGES}
SELECT src, dst, coalesce(f.n, 0) AS in_files, coalesce(s.n, 0) AS in_snapshot,
    CASE WHEN s.n IS NULL THEN 'files_only' WHEN f.n IS NULL THEN 'snapshot_only' ELSE 'copies_differ' END AS status
FROM (SELECT src, dst, count(*) AS n FROM valid GROUP BY ALL) f
FULL JOIN (SELECT src, dst, count(*) AS n FROM edges GROUP BY ALL) s USING (src, dst)
WHERE f.n IS DISTINCT FROM s.n"""


def crawl_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both crawls into one edge list with each edge's occurrence count and distinct crawl count."""
    edge_lines_path, output_path = _prepare_job_folders(spark, data_dir, "edge_lines")
    merge_crawls(
        spark,
        f"{edge_lines_path},{restore_files(read_table(spark, data_dir, 'follower_lines'))}",
        output_path,
    )
    return read_csv(spark, output_path, MERGED_SCHEMA)


CRAWL_MERGE_JOB_SQL = """WITH tokens AS (
    SELECT crawl, unnest(string_split(line, ' ')) AS token
    FROM (SELECT 1 AS crawl, line FROM edge_lines UNION ALL SELECT 2, line FROM follower_lines))
SELECT try_cast(split_part(token, ',', 1) AS BIGINT) AS src, try_cast(split_part(token, ',', 2) AS BIGINT) AS dst,
    count(*) AS copies, count(DISTINCT crawl)::INTEGER AS crawls
FROM tokens WHERE regexp_matches(token, '^[+-]?[0-9]+,[+-]?[0-9]+(,|$)') AND src IS NOT NULL AND dst IS NOT NULL
GROUP BY ALL"""

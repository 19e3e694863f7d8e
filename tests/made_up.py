"""Small edge-case datasets for tests. All rows, including the corrupted text, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise, permutations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from edgewise.sources.tables import SCHEMAS

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
START = datetime(2025, 3, 19, tzinfo=UTC)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

UNUSUAL_FILE_NAMES = (
    "a.txt",
    "_hidden",
    "007",
    "with space+plus%20.gz",
    "wild[*]{\u00e9}",
    "nested/name",
    "",
)

UNUSUAL_EDGE_LINES = (
    *(
        "",
        " ",
        "   ",
        "\t",
        "1",
        "1,",
        ",2",
        ",",
        "1,,3",
        "src,dst",
        "# note",
        "1;2",
        "1, 2",
        " 1,2",
        "1,2 ",
    ),
    *(
        "1,2 3,4",
        '"1","2"',
        "1,2.0",
        "1,1e3",
        "+-1,2",
        "+,2",
        "1,\u0662",
        "1,2\u00a0",
        "1,2\u0085",
        "1,2\u2028",
    ),
    *(
        "\ufeff1,2",
        "\ufeff1,2",
        "\ufeffsrc,dst",
        "99999,x",
        f"1,{HIGHEST_ID + 1}",
        f"{LOWEST_ID - 1},1",
    ),
    *(
        f"{LOWEST_ID},{HIGHEST_ID}",
        f"{'0' * 30}1,+2",
        "-0,1",
        "1,2,",
        "2,3,x y\u2028z",
        "3,1,\x00",
        "10000,1",
    ),
    *("01,02", "02,03", "03,01", "9999,-5", "-5,1", "1,9999"),
)

UNUSUAL_FOLLOWER_LINES = (
    *(
        "",
        " ",
        "  ",
        " 1,2",
        "1,2  3,4",
        "1,2   ",
        "1",
        "1,",
        "1,,",
        ",",
        ",2",
        "1,,3",
        "src,dst",
        "1,02 1,2",
    ),
    *(
        '1,"2"',
        '1,"',
        '1,""',
        "1,\\",
        '1,\\"',
        "1,#2",
        "1,\t",
        "1,\t2\t",
        "1,2\u00a03,4",
        "(1,2)",
        "1,NULL",
    ),
    *(
        "1,@\u00c9",
        "1,@E\u0301",
        "1,@\u00e9",
        "1,\ufeff2",
        "\ufeff1,2",
        "1,\x002",
        "1,\u2028",
        "1,\U0001f600",
        "1,2,x",
    ),
)


def random_edges(seed: int, user_count: int, edge_count: int) -> list[tuple[int, int]]:
    """Generate a random multigraph with self-loops and destinations skewed toward low IDs."""
    rng = random.Random(seed)
    return [
        (rng.randrange(user_count), int(user_count * rng.random() ** 2))
        for _ in range(edge_count)
    ]


def make_path_edges(user_ids: range, mutual: bool = False) -> list[tuple[int, int]]:
    edges = list(pairwise(user_ids))
    return edges + [(dst, src) for src, dst in edges if mutual]


def make_unusual_edges() -> list[tuple[int | None, int | None]]:
    """Build edges with in- and out-degree hubs, many duplicates, a follower farm, a clique, paths, self-loops, nulls and boundary IDs."""
    bot_edges = [
        (bot, target)
        for bot in range(2000, 2006)
        for target in range(20)
        if target != bot % 7
    ]
    return [
        *random_edges(1, 40, 220),
        *((user, 3) for user in range(60)),
        *((5, user) for user in range(10, 70)),
        *[(1, 2)] * 300,
        *[(2, 7), (7, 1), (3, 3), (3, 3), (3, 4), (900, 900)],
        *bot_edges,
        *permutations(range(99_998, 100_003), 2),
        *make_path_edges(range(500, 506)),
        *make_path_edges(range(600, 604), mutual=True),
        *[
            (0, 500),
            (LOWEST_ID, HIGHEST_ID),
            (HIGHEST_ID, -1),
            (-1, LOWEST_ID),
            (HIGHEST_ID, HIGHEST_ID - 1),
        ],
        *[(None, 1), (1, None), (None, None), (None, 777)],
    ]


def make_event(
    event_id, src, dst, event_type="follow", at=timedelta(), delay=timedelta(seconds=1)
) -> tuple:
    """Build a ``follow_events`` row with event time ``START + at`` that arrives ``delay`` later."""
    return event_id, src, dst, event_type, START + at, START + at + delay


def make_unusual_events() -> list[tuple]:
    """Build events with tied timestamps, gaps exactly at each threshold, late, early and duplicate deliveries, a hot key and nulls."""
    rng = random.Random(2)
    minute = timedelta(minutes=1)
    hour = timedelta(hours=1)
    event_types = ("follow",) * 5 + ("unfollow",) * 2 + ("mute", "Follow", None)
    delays = (minute,) * 4 + (
        2 * hour,
        2 * hour + timedelta(microseconds=1),
        70 * hour,
        -20 * minute,
    )
    rows = []

    def add_event(src, dst, event_type, at):
        rows.append(
            make_event(
                len(rows) * 7919 % 10007, src, dst, event_type, at, rng.choice(delays)
            )
        )

    for _ in range(500):
        add_event(
            rng.randrange(9),
            rng.randrange(14),
            rng.choice(event_types),
            rng.randrange(40) * 3 * hour,
        )
    for _ in range(80):
        add_event(1, 2, rng.choice(event_types), rng.randrange(100) * hour)
    at = timedelta()
    for _ in range(90):
        at += rng.choice(
            (0 * minute, minute)
            + (10 * minute,) * 9
            + (10 * minute + timedelta(seconds=1),)
        )
        add_event(50, rng.randrange(45, 60), "follow", at)
    add_event(HIGHEST_ID, LOWEST_ID, "follow", 80 * hour)
    add_event(LOWEST_ID, HIGHEST_ID, "follow", 81 * hour)
    add_event(None, 1, "follow", hour)
    add_event(1, None, "follow", hour)
    pre_epoch_time = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    rows += [
        (-1, 1, 2, "follow", None, START),
        (-2, 70, 71, "follow", pre_epoch_time, pre_epoch_time),
    ]
    return rows + rng.sample(rows, 60)


def _make_archive_rows(lines: list[str]) -> list[tuple[int, str, str]]:
    return [
        (i, UNUSUAL_FILE_NAMES[i % len(UNUSUAL_FILE_NAMES)], line)
        for i, line in enumerate(lines)
    ]


def make_unusual_tables() -> dict[str, list[tuple]]:
    tokens = [f"{src},{dst}" for src, dst in random_edges(3, 15, 150)]
    countries = ("AA", "aa", " AA", "", None, "unknown", "BB")
    return {
        "follow_edges": make_unusual_edges(),
        "follow_events": make_unusual_events(),
        "edge_lines": _make_archive_rows([*UNUSUAL_EDGE_LINES, *tokens, *["4,1"] * 40]),
        "follower_lines": _make_archive_rows(
            [*UNUSUAL_FOLLOWER_LINES, " ".join(tokens), *tokens]
        ),
        "accounts": [
            (
                user,
                f"@u{user}" if user % 4 else None,
                countries[user % 7],
                START if user % 9 else None,
            )
            for user in range(1, 90)
        ],
        "spam_labels": [
            (user % 70, (True, False, None, False)[user % 4]) for user in range(100)
        ],
        "featured_accounts": [
            (3, "news"),
            (9, "news"),
            (505, "News"),
            (4242, "sport"),
            (601, "sport"),
        ],
    }


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)

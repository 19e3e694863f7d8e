"""Small test cases with hand-calculated expected results. All data is synthetic."""

from datetime import date, timedelta
from itertools import combinations

import pytest

from edgewise.queries import named_queries
from tests.made_up import START, make_event, write_tables
from tests.support import rows

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
FIRST = date(2025, 3, 19)
SECOND = date(2025, 3, 20)
THIRD = date(2025, 3, 21)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: rows(
        named_queries()[query_name](spark, write_tables(tmp_path, tables))
    )


def test_rich_club(run):
    """Four users form a clique, and the first is also connected to a fifth."""
    edges = [*combinations(range(4), 2), (4, 0), (1, 0)]
    assert run("rich_club", follow_edges=edges) == [
        (1, 5, 7, 0.7),
        (2, 4, 6, 1.0),
        (4, 1, 0, None),
    ]


def test_follow_retention(run):
    """Of three follows, one ends after exactly one day and one after three days. The events span eight days."""
    events = [make_event(user, user, 9) for user in (1, 2, 3)]
    events += [
        make_event(4, 1, 9, "unfollow", DAY),
        make_event(5, 2, 9, "unfollow", 3 * DAY),
        make_event(6, 4, 9, at=8 * DAY),
    ]
    assert run("follow_retention", follow_events=events) == [
        (FIRST, 1, 3, 2, 2 / 3),
        (FIRST, 7, 3, 1, 1 / 3),
    ]


def test_edge_file_report(run):
    lines = [
        (1, "a", "5,-2"),
        (2, "a", "07,7"),
        (3, "a", "src,dst"),
        (4, "a", "1,3,x"),
        (5, "b", ""),
    ]
    assert run("edge_file_report", edge_lines=lines) == [
        ("a", 4, 1, 0.25, 1, -2, 7),
        ("b", 1, 1, 1.0, 0, None, None),
    ]


def test_four_cycle_count(run):
    """Three two-hop paths from 1 to 3 form three cycles returning via 4 and two more returning via 2."""
    edges = [
        (1, 2),
        (1, 5),
        (1, 6),
        (2, 3),
        (5, 3),
        (6, 3),
        (3, 4),
        (4, 1),
        (4, 1),
        (3, 2),
        (2, 1),
        (1, 1),
    ]
    assert run("four_cycle_count", follow_edges=edges) == [(5,)]


def test_timed_triangles(run):
    """Event 3 closes the cycle after exactly one day.

    Event 4 is one second outside the window and event 5 has the same timestamp as event 2, so neither counts.
    """
    events = [
        make_event(1, 1, 2),
        make_event(2, 2, 3, at=HOUR),
        make_event(3, 3, 1, at=DAY),
    ]
    events += [
        make_event(4, 3, 1, at=DAY + timedelta(seconds=1)),
        make_event(5, 3, 1, at=HOUR),
    ]
    assert run("timed_triangles", follow_events=events) == [
        (1, 2, 3, 1, 2, 3, (START + DAY).replace(tzinfo=None))
    ]


def test_daily_follower_growth(run):
    """User 9 starts with two followers. Duplicate follows and unfollows from non-followers are no-ops."""
    events = [
        make_event(1, 3, 9),
        make_event(2, 1, 9),
        make_event(3, 1, 9, "unfollow", DAY),
        make_event(4, 2, 9, "unfollow", DAY),
    ]
    events += [make_event(5, 1, 9, at=DAY + HOUR), make_event(6, 8, 9, "unfollow", DAY)]
    actual = run(
        "daily_follower_growth",
        follow_edges=[(1, 9), (2, 9), (2, 9)],
        follow_events=events,
    )
    assert actual == [(9, FIRST, 1, 0, 3), (9, SECOND, 1, 2, 2)]


def test_daily_triangle_count(run):
    """A follow closes two triangles, and an unfollow removes one the next day.

    A follow that is undone on the same day does not affect the daily count.
    """
    events = [make_event(1, 3, 1), make_event(2, 1, 4, "unfollow", DAY)]
    events += [
        make_event(3, 1, 4, at=2 * DAY),
        make_event(4, 1, 4, "unfollow", 2 * DAY + HOUR),
    ]
    actual = run(
        "daily_triangle_count",
        follow_edges=[(1, 2), (2, 3), (1, 4), (4, 3)],
        follow_events=events,
    )
    assert actual == [(FIRST, 5, 2), (SECOND, 4, 1), (THIRD, 4, 1)]

"""Streaming jobs over incoming text files; see ``edgewise.sources.text.stream_lines``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from edgewise.functions.numbers import total
from edgewise.operators.edges import count_edge_copies
from edgewise.operators.parsing import (
    get_valid_records,
    parse_edge_lines,
    parse_follower_lines,
    get_rejected_records,
)
from edgewise.operators.paths import find_closing_paths
from edgewise.plans.scratch import Stored, store
from edgewise.sources.versioned import Table, Version
from edgewise.streaming.adjacency import append_pairs, read_adjacent_pairs
from edgewise.streaming.job import StreamJob


class FollowerCounts(StreamJob):
    """Count valid tokens per followed user. Each batch upserts only the counts that changed."""

    COUNTS = Table("counts", "user_id string, followers bigint", key=("user_id",))

    def transform(self, stream: DataFrame) -> DataFrame:
        tokens = get_valid_records(parse_follower_lines(stream))
        return tokens.groupBy(col("dst").alias("user_id")).agg(
            count("*").alias("followers")
        )

    def absorb(self, batch: Stored, draft: Version) -> None:
        draft.write(self.COUNTS, batch.rows)

    def result(self) -> DataFrame:
        return self.tables.read(self.COUNTS)


class EdgeIngest(StreamJob):
    """Append edges, deduplicated across batches, and quarantine invalid lines."""

    EDGES = Table("edges", "src bigint, dst bigint", order=("src", "dst"))
    QUARANTINE = Table("quarantine", "file_name string, line string, reason string")

    def transform(self, stream: DataFrame) -> DataFrame:
        parsed = parse_edge_lines(stream)
        return parsed.withColumn("line", when(col("reason").isNotNull(), col("line")))

    def absorb(self, batch: Stored, draft: Version) -> None:
        join_keys = list(self.EDGES.order)
        batch_edges = get_valid_records(batch.rows).select(*join_keys).distinct()
        draft.write(
            self.EDGES,
            batch_edges.join(
                draft.find(self.EDGES, batch, join_keys), join_keys, "anti"
            ),
        )
        draft.write(self.QUARANTINE, get_rejected_records(batch.rows))

    def result(self) -> DataFrame:
        return self.tables.read(self.EDGES)

    def quarantine(self) -> DataFrame:
        return self.tables.read(self.QUARANTINE)


class TriangleCount(StreamJob):
    """Maintain uncapped running counts of edges, closed walks of length three and triangles.

    Each batch counts only the walks that use one of its edges. For the old and new edge-count matrices O and N,
    trace((O + N)^3) - trace(O^3) = 3 trace(NOO) + 3 trace(NNO) + trace(NNN), and each term starts with N.
    """

    TOTALS = Table("totals", "edges bigint, closed_walks bigint")

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_valid_records(parse_edge_lines(stream)).select("src", "dst")

    def absorb(self, batch: Stored, draft: Version) -> None:
        new_edges = store(count_edge_copies(batch.rows))
        old_edges = read_adjacent_pairs(draft, new_edges).selectExpr(
            "src", "dst", "copies AS old", "0L AS new"
        )
        degrees = append_pairs(draft, new_edges.rows)
        walks = find_closing_paths(
            new_edges,
            old_edges.union(new_edges.rows.selectExpr("src", "dst", "0L", "copies")),
            degrees,
        )
        added_walks = expr(
            "copies * (3 * (second_old + second_new) * third_old + second_new * third_new)"
        )
        previous_totals = self._latest(draft.read(self.TOTALS)).first()
        draft.write(
            self.TOTALS,
            walks.agg(
                lit(previous_totals.edges + batch.count).alias("edges"),
                (total(added_walks) + previous_totals.closed_walks).alias(
                    "closed_walks"
                ),
            ),
        )

    @staticmethod
    def _latest(totals: DataFrame) -> DataFrame:
        """Return the latest totals as column maxima, since each batch appends a row and totals never decrease."""
        return totals.agg(
            *(coalesce(F.max(name), lit(0)).alias(name) for name in totals.columns)
        )

    def result(self) -> DataFrame:
        latest = self._latest(self.tables.read(self.TOTALS))
        return latest.filter("closed_walks > 0").selectExpr(
            "*", "closed_walks div 3 AS triangles"
        )

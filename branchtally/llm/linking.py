"""Find connected components of linked documents by hooking and pointer jumping (Shiloach and Vishkin, 1982).

Each component is labelled with its smallest id. Most duplicates link directly to their first occurrence, and such
shallow components converge in one iteration. Others take a logarithmic number of iterations. Every step is a join or
an aggregation whose result is materialized to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from branchtally.llm.corpus import materialize
from branchtally.operators.joins import lookup_join

EDGES_PER_FILE = 1 << 20


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    The input must be a materialized edge list ``(a, b)`` without self-loops.
    """
    roots_df = empty_df = edges_df.selectExpr("a AS node", "b AS root").limit(0)
    while num_edges := edges_df.count():
        # The shuffle partition count is tuned for the corpus, which is much larger than the edge list.
        num_partitions = max(
            num_edges // EDGES_PER_FILE,
            edges_df.sparkSession.sparkContext.defaultParallelism,
        )
        parents_df = edges_df.groupBy(greatest("a", "b").alias("node")).agg(
            F.min(least("a", "b")).alias("root")
        )
        new_roots_df = _compress_paths(
            materialize(parents_df.coalesce(num_partitions), "hooks"), num_partitions
        )
        if roots_df is empty_df:
            roots_df = new_roots_df
        else:
            roots_df = materialize(
                map_to_roots(roots_df, "root", new_roots_df)
                .unionByName(new_roots_df)
                .coalesce(num_partitions),
                "roots",
            )
        edges_df = materialize(
            map_to_roots(map_to_roots(edges_df, "a", new_roots_df), "b", new_roots_df)
            .where("a != b")
            .coalesce(num_partitions),
            "links",
        )
    return roots_df


def map_to_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its root, leaving unmatched ids unchanged."""
    joined_df = lookup_join(
        df, roots_df.selectExpr(f"node AS {column}", "root AS _root"), column, "left"
    )
    return joined_df.withColumn(column, coalesce("_root", column)).drop("_root")


def _compress_paths(parents_df: DataFrame, num_partitions: int) -> DataFrame:
    while True:
        updated_df = materialize(
            map_to_roots(
                parents_df.withColumn("before", col("root")), "root", parents_df
            ).coalesce(num_partitions),
            "jumps",
        )
        parents_df = updated_df.drop("before")
        if not updated_df.where("root != before").count():
            return parents_df

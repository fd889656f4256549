"""Slowly changing dimension (SCD) Type 2 history from periodic snapshots.

A key has at most one row per load, so window partitions are bounded by the number of loads, regardless of
table size or skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit, md5, row_number, unhex, when

from branchtally.functions.keys import serialize_row

VALID_FROM = "valid_from_ts"
VALID_TO = "valid_to_ts"


@dataclass(frozen=True)
class HistorySpec:
    """Configuration for building SCD Type 2 versions from snapshots.

    A version starts at a key's first row and whenever the serialized ``tracked`` columns differ from the
    previous row. Untracked columns keep the values of the version's first row. A key missing from a snapshot
    neither closes nor opens a version; see ``operators.snapshots`` for history with delete detection.
    """

    key: str
    surrogate: str
    tracked: tuple[str, ...]
    stamp: str = "loaded_at"

    def mark_starts(self, snapshots: DataFrame) -> DataFrame:
        """Add ``valid_from_ts``: the row's timestamp if it starts a version, otherwise null.

        Rows are compared by hash, so the tracked columns are only shuffled if the caller selects them.
        """
        row_hash = col("_state")
        previous_hash = lag(row_hash).over(
            Window.partitionBy(self.key).orderBy(self.stamp)
        )
        return (
            snapshots.withColumn(
                "_state", unhex(md5(serialize_row(snapshots, *self.tracked)))
            )
            .withColumn(
                VALID_FROM, when(~row_hash.eqNullSafe(previous_hash), col(self.stamp))
            )
            .drop("_state")
        )

    def keyed_starts(self, flagged_df: DataFrame) -> DataFrame:
        """Filter the output of ``mark_starts`` to rows that start a version, and prepend the surrogate key."""
        return flagged_df.where(col(VALID_FROM).isNotNull()).select(
            md5(serialize_row(flagged_df, self.key, VALID_FROM)).alias(self.surrogate),
            "*",
        )

    def build(self, snapshots: DataFrame) -> DataFrame:
        """Return one row per version with its validity range, ``is_current`` and ``version_number``, in one shuffle."""
        return self.with_ends(self.starts(snapshots))

    def starts(self, snapshots: DataFrame) -> DataFrame:
        """Return the start row of each version, with only the columns that later snapshots cannot change."""
        return self.keyed_starts(self.mark_starts(snapshots)).drop(self.stamp)

    def later_starts(
        self, existing_starts: DataFrame, snapshots: DataFrame
    ) -> DataFrame:
        """Return only the new version starts that later snapshots add to ``existing_starts``."""
        existing_df = (
            existing_starts.drop(self.surrogate)
            .withColumnRenamed(VALID_FROM, self.stamp)
            .withColumn("_known", lit(True))
        )
        combined_df = snapshots.unionByName(existing_df, allowMissingColumns=True)
        return self.starts(combined_df).where(col("_known").isNull()).drop("_known")

    def with_ends(self, version_starts: DataFrame) -> DataFrame:
        """Add ``valid_to_ts``, ``is_current`` and ``version_number``. Each version ends when the next one starts."""
        window = Window.partitionBy(self.key).orderBy(VALID_FROM)
        next_start = lead(VALID_FROM).over(window)
        version_number = row_number().over(window).cast("long")
        return version_starts.withColumns(
            {
                VALID_TO: next_start,
                "is_current": next_start.isNull(),
                "version_number": version_number,
            }
        )


def with_next_start(history: DataFrame, *keys: str) -> DataFrame:
    """Add ``next_valid_from_ts``, the start of the next version with the same keys."""
    return history.withColumn(
        "next_valid_from_ts",
        lead(VALID_FROM).over(Window.partitionBy(*keys).orderBy(VALID_FROM)),
    )

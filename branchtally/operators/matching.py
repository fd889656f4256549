"""One-to-one record matching between two datasets using a waterfall of exact-match rules."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from branchtally.operators.frames import union_by_name
from branchtally.operators.joins import clustered_join


@dataclass(frozen=True)
class MatchRule:
    """A rule that matches records whose ``keys`` are all equal and non-null."""

    name: str
    keys: tuple[str, ...]


@dataclass(frozen=True)
class MatchWaterfall:
    """Match rules applied in priority order to records with the same ``scope`` value.

    For each key present on both sides, a rule pairs the lowest left ID with the lowest right ID. Unmatched
    records fall through to the next rule. Each pair comes from two min aggregates, so a placeholder key shared by
    millions of records is pre-aggregated before the shuffle, and candidate pairs are never materialized.
    """

    left_id: str
    right_id: str
    scope: str
    rules: tuple[MatchRule, ...]

    def shared_keys(
        self, left: DataFrame, right: DataFrame
    ) -> Iterator[tuple[MatchRule, DataFrame]]:
        """Yield each rule and its keys found on both sides, with the matched IDs, ``left_count`` and ``right_count``."""
        columns = [
            self.scope,
            *dict.fromkeys(key for rule in self.rules for key in rule.keys),
        ]
        sides = ((left, self.left_id, True), (right, self.right_id, False))
        unmatched_df = union_by_name(
            df.select(
                *columns, lit(is_left).alias("_is_left"), col(id_col).alias("_id")
            )
            for df, id_col, is_left in sides
        )
        for rule in self.rules:
            keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in rule.keys)
            # Exclude null keys inside the aggregate. A separate filter would evaluate each key expression twice.
            matches_df = (
                unmatched_df.groupBy(*rule.keys, self.scope)
                .agg(
                    expr(
                        f"min(if(_is_left AND {keys_not_null}, _id, NULL)) AS {self.left_id}"
                    ),
                    expr(f"min(if(_is_left, NULL, _id)) AS {self.right_id}"),
                    expr("count_if(_is_left) AS left_count"),
                    expr("count_if(NOT _is_left) AS right_count"),
                )
                .dropna(subset=[self.left_id, self.right_id])
            )
            yield rule, matches_df
            matched_ids = matches_df.selectExpr(
                f"stack(2, {self.left_id}, TRUE, {self.right_id}, FALSE) AS (_id, _is_left)",
                self.scope,
                "1 AS _paired",
            )
            # An anti-join would be pushed down into both branches of the union, evaluating the rule twice.
            flagged_df = unmatched_df.join(
                matched_ids, ["_id", "_is_left", self.scope], "left"
            )
            unmatched_df = flagged_df.where("_paired IS NULL").drop("_paired")

    def pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return the scope, both IDs and ``rule_name`` for every matched pair."""
        return union_by_name(
            matches_df.select(
                self.scope,
                self.left_id,
                self.right_id,
                lit(rule.name).alias("rule_name"),
            )
            for rule, matches_df in self.shared_keys(left, right)
        )

    def side_by_side(
        self,
        pairs: DataFrame,
        left: DataFrame,
        right: DataFrame,
        parts: int | None = None,
    ) -> DataFrame:
        """Full outer join both sides through ``pairs``, returning one row per matched pair or unmatched record.

        The two sides must have distinct column names. Unmatched left records use their own ID as the join key,
        because their null right ID would skew them all into one task. If ``parts`` is set, the result has that many
        partitions and each record's rows are contiguous across scopes.
        """

        def join(
            df: DataFrame, other_df: DataFrame, keys: list[str], how: str
        ) -> DataFrame:
            return (
                clustered_join(df, other_df, keys, how, parts)
                if parts
                else df.join(other_df, keys, how)
            )

        right_id = col(self.right_id)
        keyed_left = (
            join(left, pairs, [self.left_id, self.scope], "left")
            .withColumns(
                {
                    "_slot": coalesce(right_id, self.left_id),
                    "_on_right": right_id.isNotNull(),
                }
            )
            .drop(self.right_id)
        )
        keyed_right = right.withColumns(
            {"_slot": right_id, "_on_right": right_id.isNotNull()}
        )
        join_keys = ["_slot", "_on_right"]
        return join(keyed_left, keyed_right, [*join_keys, self.scope], "full").drop(
            *join_keys
        )

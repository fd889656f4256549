"""Scoring models exposed as named queries over a directory of landing tables. Each model logs its holdout metrics."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from branchtally.clock import DEFAULT_RUN_DATE
from branchtally.operators.frames import union_by_name
from branchtally.plans.warehouse import Warehouse
from branchtally.scoring.cross_sell import score_cross_sell
from branchtally.scoring.defaults import score_defaults
from branchtally.scoring.logistic import ScoringResult
from branchtally.scoring.matches import score_matches
from branchtally.session import map_concurrently

log = logging.getLogger(__name__)

LOAN_HOLDOUT_SPAN = timedelta(days=365)


def match_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match probability for each current customer and policy holder pair that shares a blocking key."""
    return _build_score_output(
        _run_match_scoring(Warehouse.over_folder(spark, data_dir).keep_newest_people())
    )


def loan_default_model(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each loan's probability of default. Loans disbursed in the year up to the run date are held out."""
    return _build_score_output(
        _run_default_scoring(Warehouse.over_folder(spark, data_dir, run_date))
    )


def cross_sell_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current lending customer's propensity to hold insurance."""
    return _build_score_output(
        score_cross_sell(Warehouse.over_folder(spark, data_dir).keep_newest_people())
    )


def model_holdout_quality(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return ranking and calibration metrics for each of the three models on its holdout set."""
    warehouse = Warehouse.over_folder(spark, data_dir, run_date).keep_newest_people()
    results = map_concurrently(
        spark,
        lambda score_fn: score_fn(warehouse),
        (_run_match_scoring, _run_default_scoring, score_cross_sell),
    )
    return union_by_name(
        result.holdout_quality().select(lit(result.score).alias("score"), "*")
        for result in results
    )


def _run_match_scoring(warehouse: Warehouse) -> ScoringResult:
    return score_matches(warehouse.customers, warehouse.holders)


def _run_default_scoring(warehouse: Warehouse) -> ScoringResult:
    holdout_from = warehouse.run_date - LOAN_HOLDOUT_SPAN
    return score_defaults(
        warehouse.loans, warehouse.applications, warehouse.repayments, holdout_from
    )


def _build_score_output(result: ScoringResult) -> DataFrame:
    log.info(
        "%s on the holdout: %s", result.score, result.holdout_quality().first().asDict()
    )
    return result.rows

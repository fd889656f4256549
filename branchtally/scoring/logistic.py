"""Train a logistic regression on non-holdout rows, score every row, and evaluate the model on the holdout set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    zeroifnull,
)

from branchtally.functions.amounts import safe_ratio
from branchtally.operators.sequences import running_total
from branchtally.sources.scratch import stash

HOLDOUT_COLUMN = "is_holdout"

# L2 penalty on standardized weights. Divided by the row count, so it stabilizes small samples and fades on large ones.
PRIOR_STRENGTH = 5.0
MAX_ITERATIONS = 500
CONVERGENCE_TOLERANCE = 1e-5

# Gradients are summed in nondeterministic task completion order. Rounding the weights makes refits reproducible.
WEIGHT_DIGITS = 7


@dataclass(frozen=True)
class ScoringResult:
    """Scored rows and the model weights. ``score`` names the column that holds the predicted probability."""

    rows: DataFrame
    label: str
    score: str
    weights: Mapping[str, float]

    def holdout_quality(self) -> DataFrame:
        """Return one row of labelled holdout metrics: class counts, ROC AUC, and predicted and actual positive rates."""
        label = col(self.label)
        score = col(self.score)
        negatives_below = col("running_total") - col("negatives") / 2
        positive_count = zeroifnull(F.sum("positives"))
        negative_count = zeroifnull(F.sum("negatives"))
        counts_by_score = (
            self.rows.where(col(HOLDOUT_COLUMN) & label.isNotNull())
            .groupBy(score.alias("level"))
            .agg(
                count_if(label).alias("positives"),
                count_if(~label).alias("negatives"),
                F.sum(score).alias("expected"),
            )
        )
        return (
            running_total(stash(counts_by_score, "score-levels"), "level", "negatives")
            .withColumn("wins", col("positives") * negatives_below)
            .agg(
                positive_count.alias("positive_count"),
                negative_count.alias("negative_count"),
                safe_ratio(
                    F.sum("wins"), positive_count.cast("double") * negative_count
                ).alias("area_under_roc"),
                safe_ratio(F.sum("expected"), positive_count + negative_count).alias(
                    "mean_probability"
                ),
                safe_ratio(positive_count, positive_count + negative_count).alias(
                    "positive_share"
                ),
            )
        )


def fit_and_score(
    examples: DataFrame,
    kept: Sequence[str],
    features: Mapping[str, Column],
    label: str,
    score: str,
) -> ScoringResult:
    """Train on the non-holdout rows with a non-null boolean ``label``, then score all rows.

    ``kept`` lists the passthrough columns and must include the label and ``is_holdout``. Null features default to 0.
    If either class is missing from the training set, no model is fitted and all rows get the smoothed positive rate.
    Raises ``ArithmeticError`` if the fit does not converge.
    """
    feature_exprs = (
        zeroifnull(feature.cast("double")).alias(f"_{name}")
        for name, feature in features.items()
    )
    features_df = stash(examples.select(*kept, *feature_exprs), "examples")
    feature_columns = [f"_{name}" for name in features]
    train_df = features_df.where(~col(HOLDOUT_COLUMN) & col(label).isNotNull())
    train_count, positive_count = train_df.agg(count("*"), count_if(label)).first()
    if not 0 < positive_count < train_count:
        return ScoringResult(
            features_df.select(
                *kept, lit((positive_count + 0.01) / (train_count + 0.02)).alias(score)
            ),
            label,
            score,
            {},
        )

    estimator = LogisticRegression(
        regParam=PRIOR_STRENGTH / train_count,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
    )
    model = estimator.fit(
        train_df.select(
            col(label).cast("double").alias("label"),
            array_to_vector(array(*feature_columns)).alias("features"),
        )
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the fit of {score} did not converge in {MAX_ITERATIONS} iterations"
        )
    intercept, *weights = (
        round(float(w), WEIGHT_DIGITS) for w in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (col(column) * weight for column, weight in zip(feature_columns, weights)),
        lit(intercept),
    )
    scored_df = features_df.select(*kept, (1 / (1 + exp(-log_odds))).alias(score))
    return ScoringResult(
        scored_df,
        label,
        score,
        {"intercept": intercept, **dict(zip(features, weights))},
    )


def log_scale(amount: Column | str) -> Column:
    """Apply a log1p transform to a skewed amount or count. Negative and null values are treated as 0."""
    return log1p(greatest(amount, lit(0)).cast("double"))

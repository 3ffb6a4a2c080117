"""Linear regression with predictions as column expressions, and target encoding for categorical features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.runtime import materialize

# Minimal L2 regularization to keep the fit well defined when features are constant or collinear.
_RIDGE = 1e-4


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model, where ``error`` is the RMSE on the training data."""

    weights: Mapping[str, float]
    intercept: float
    error: float

    def predict(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def fit_linear(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> LinearFit:
    """Regress ``label_col`` on non-null ``features`` using the normal equations.

    If ``train_df`` is empty, the returned model predicts 0.
    """
    if train_df.isEmpty():
        return LinearFit({}, 0.0, 0.0)
    vectors = VectorAssembler(
        inputCols=list(features), outputCol="_features"
    ).transform(train_df)
    model = LinearRegression(
        featuresCol="_features", labelCol=label_col, solver="normal", regParam=_RIDGE
    ).fit(vectors)
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    return LinearFit(weights, model.intercept, model.summary.rootMeanSquaredError)


def with_group_effects(
    df: DataFrame,
    factors: Sequence[str],
    label_col: str,
    fold_col: str,
    num_folds: int,
    smoothing: int = 5,
) -> DataFrame:
    """Target-encode each string column in ``factors`` as its category's mean label minus the global mean.

    ``fold_col`` must be below ``num_folds`` for training rows and null for all others. Encodings are computed
    out of fold to prevent target leakage. Each category gets ``smoothing`` pseudo-observations at the global
    mean, which shrinks rare categories toward it. ``df`` is read three times.
    """
    train_df = df.filter(F.isnotnull(fold_col))
    global_mean = train_df.agg(F.avg(label_col)).first()[0] or 0.0

    def compute_out_of_fold_effect(held_out_fold: int) -> Column:
        residual = F.when(
            F.col(fold_col) != held_out_fold, F.col(label_col) - global_mean
        )
        return F.sum(residual) / (F.count(residual) + smoothing)

    group_effects = (
        train_df.select(
            fold_col,
            label_col,
            F.posexplode(F.array(*factors)).alias("_factor", "_value"),
        )
        .groupBy("_factor", "_value")
        .agg(
            F.array(*map(compute_out_of_fold_effect, range(num_folds + 1))).alias(
                "_effects"
            )
        )
    )
    group_effects = materialize(group_effects, "group-effects")
    effect = F.coalesce(
        F.get("_effects", F.coalesce(fold_col, F.lit(num_folds))), F.lit(0.0)
    )
    for index, factor in enumerate(factors):
        effects = group_effects.filter(F.col("_factor") == index).select(
            F.col("_value").alias(factor), "_effects"
        )
        df = (
            lookup_join(df, effects, factor, "left")
            .withColumn(factor, effect)
            .drop("_effects")
        )
    return df

"""Ridge regression on column expressions, solved in one pass over the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Categorical features are hashed into this many buckets, so model size is independent of the data.
_NUM_HASH_BUCKETS = 512
_REG_PARAM = 0.001


@dataclass(frozen=True, eq=False)
class Features:
    """Numeric and categorical (string) feature expressions, which must never be null."""

    numbers: Sequence[Column]
    categories: Sequence[Column]

    def fit(self, df: DataFrame, label: Column) -> LinearRegressionModel | None:
        """Fit a regression that predicts `label`, or return None if `df` is empty."""
        if df.isEmpty():
            return None
        regression = LinearRegression(
            featuresCol="_features", regParam=_REG_PARAM, solver="normal"
        )
        return regression.fit(
            self._assemble(df).select("_features", label.alias("label"))
        )

    def predict(
        self, model: LinearRegressionModel | None, df: DataFrame, output_col: str
    ) -> DataFrame:
        """Add the model's prediction as `output_col`, which is null if `model` is None."""
        if model is None:
            return df.withColumn(output_col, F.lit(None).cast("double"))
        return model.transform(
            self._assemble(df), {model.predictionCol: output_col}
        ).drop("_features")

    def _assemble(self, df: DataFrame) -> DataFrame:
        numeric_cols = {
            f"_number_{i}": value.cast("double") for i, value in enumerate(self.numbers)
        }
        categorical_cols = {
            f"_category_{i}": value for i, value in enumerate(self.categories)
        }
        hasher = FeatureHasher(
            inputCols=list(categorical_cols),
            outputCol="_hashed",
            numFeatures=_NUM_HASH_BUCKETS,
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, "_hashed"], outputCol="_features"
        )
        assembled = assembler.transform(
            hasher.transform(df.withColumns(numeric_cols | categorical_cols))
        )
        return assembled.drop(*numeric_cols, *categorical_cols, "_hashed")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def linear_spline_basis(value: Column, knots: Sequence[float]) -> list[Column]:
    """Return piecewise linear basis features for `knots`, constant beyond the boundary knots."""
    return [clamp(value, low, high) for low, high in zip(knots, knots[1:])]

"""Model call latency prediction, used for runtime forecasting and load balancing."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.text import has_content, word_count
from sparklingo.learning.linear import Features, clamp, linear_spline_basis
from sparklingo.operators.calls import deduplicate_calls
from sparklingo.operators.joins import skew_join
from sparklingo.operators.reshape import unpivot_to_cells
from sparklingo.operators.runs import (
    RUN_SPLIT_KEY,
    normalized_column_names,
    select_requestable_rows,
    with_defaults,
)

_SETTING_COLUMNS = ("model_id", "quantization", "src_language", "trg_language")
_LOG_LENGTH_KNOTS = (0, 2, 3, 4, 5, 22)
_MAX_LATENCY_MS = 2**31
_MS_PER_HOUR = 3_600_000


def extract_call_features(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the text size, run settings and `latency_ms` of each deduplicated call.

    Calls from unknown runs are dropped. The latency is null unless the call succeeded and was timed.
    """
    has_valid_latency = F.col("error").isNull() & (F.col("latency_ms") > 0)
    latency = F.when(has_valid_latency, F.col("latency_ms")).alias("latency_ms")
    size_columns = _text_size_columns(F.coalesce("source_text", F.lit("")))
    unique_calls = deduplicate_calls(calls, "run_id", "row_id", *size_columns, latency)
    return skew_join(
        unique_calls,
        with_defaults(runs).select("run_id", *_SETTING_COLUMNS),
        ["run_id"],
    )


@dataclass(frozen=True)
class LatencyModel:
    """Linear spline of log latency on log length, with model, quantization and language effects."""

    regression: LinearRegressionModel | None

    @classmethod
    def fit(cls, calls: DataFrame) -> LatencyModel:
        """Fit the model on the rows of `extract_call_features` that have a latency."""
        timed_calls = calls.filter(F.col("latency_ms").isNotNull())
        return cls(_build_features().fit(timed_calls, F.log("latency_ms")))

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add `predicted_ms`, which is finite and positive, or null if there was no training data."""
        latency_ms = F.exp(clamp(F.col("predicted_ms"), 0.0, math.log(_MAX_LATENCY_MS)))
        predictions = _build_features().predict(self.regression, calls, "predicted_ms")
        return predictions.withColumn("predicted_ms", latency_ms)

    def forecast(
        self, runs: DataFrame, rows: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Estimate `n_calls` and `model_hours` per run for the subset of `columns` that it selects.

        A prediction is the product of a text factor and a settings factor, so each split is
        aggregated once and then scaled per run, regardless of how many runs use it.
        """
        text = F.col("text")
        blank_settings = dict.fromkeys(_SETTING_COLUMNS, F.lit(""))
        cells = unpivot_to_cells(
            select_requestable_rows(rows), RUN_SPLIT_KEY, columns
        ).filter(has_content(text))
        baseline_totals = (
            self.predict(
                cells.select("*", *_text_size_columns(text)).withColumns(blank_settings)
            )
            .groupBy(*RUN_SPLIT_KEY, "column_name")
            .agg(F.count("*").alias("_calls"), F.sum("predicted_ms").alias("_plain_ms"))
        )
        reference_calls = with_defaults(runs).withColumns(
            {"n_chars": F.lit(100), "n_words": F.lit(20)}
        )
        run_predictions = self.predict(reference_calls).withColumnRenamed(
            "predicted_ms", "_own_ms"
        )
        scale_factors = self.predict(
            run_predictions.withColumns(blank_settings)
        ).select(
            "run_id",
            *RUN_SPLIT_KEY,
            (F.col("_own_ms") / F.col("predicted_ms")).alias("_pace"),
            F.explode_outer(normalized_column_names()).alias("column_name"),
        )
        hours = F.sum(F.zeroifnull("_plain_ms") * F.col("_pace")) / _MS_PER_HOUR
        return (
            skew_join(
                scale_factors, baseline_totals, [*RUN_SPLIT_KEY, "column_name"], "left"
            )
            .groupBy("run_id")
            .agg(
                F.zeroifnull(F.sum("_calls")).alias("n_calls"),
                hours.alias("model_hours"),
            )
        )


def _text_size_columns(text: Column) -> list[Column]:
    return [F.length(text).alias("n_chars"), word_count(text).alias("n_words")]


def _build_features() -> Features:
    return Features(
        numbers=[
            *linear_spline_basis(F.log1p("n_chars"), _LOG_LENGTH_KNOTS),
            F.log1p("n_words"),
        ],
        categories=[
            *map(F.col, _SETTING_COLUMNS),
            F.concat_ws(" ", "model_id", "quantization"),
            F.concat_ws(" ", "src_language", "trg_language"),
        ],
    )

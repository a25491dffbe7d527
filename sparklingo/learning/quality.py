"""Reference-free translation quality estimation, trained on human ratings from 0 to 100."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.text import has_content, numbers, strip, words
from sparklingo.learning.linear import Features, clamp, linear_spline_basis
from sparklingo.operators.joins import skew_join
from sparklingo.session import materialize

_LANGUAGE_COLUMNS = ("src_language", "trg_language")
_LOG_RATIO_KNOTS = (-2.0, -0.7, -0.3, 0.0, 0.3, 0.7, 2.0)
_COMPARISON_FEATURES = ("copied", "words_kept", "repeats", "numbers_lost", "ends_early")


def extract_candidate_features(pairs: DataFrame) -> DataFrame:
    """Replace `source_text` and `candidate_text` with features for common translation errors.

    These cover empty output, source copying, repetition, truncation, missing numbers and an
    unusual length ratio.
    """
    source = F.col("source_text")
    candidate = F.col("candidate_text")
    candidate_words = F.col("_said")
    source_words = F.col("_given")

    def size_ratio(subset: Column, items: Column) -> Column:
        return F.size(subset) / F.greatest(F.size(items), F.lit(1))

    def ends_sentence(text: Column) -> Column:
        return F.right(text, F.lit(1)).rlike(r"(?!,)\p{P}")

    source_numbers = F.array_distinct(numbers(source))
    features = {
        "empty": ~has_content(candidate),
        "copied": candidate == source,
        "words_kept": size_ratio(
            F.array_intersect(candidate_words, source_words),
            F.array_distinct(candidate_words),
        ),
        "repeats": size_ratio(F.array_distinct(source_words), source_words)
        - size_ratio(F.array_distinct(candidate_words), candidate_words),
        "numbers_lost": size_ratio(
            F.array_except(source_numbers, numbers(candidate)), source_numbers
        ),
        "ends_early": ends_sentence(source) & ~ends_sentence(candidate),
        "log_ratio": F.log1p(F.length(candidate)) - F.log1p(F.length(source)),
        "has_source": has_content(source),
    }
    text_columns = ("source_text", "candidate_text")
    return (
        pairs.withColumns(
            {name: strip(F.coalesce(name, F.lit(""))) for name in text_columns}
        )
        .withColumns({"_said": words(candidate), "_given": words(source)})
        .withColumns(features)
        .drop(*text_columns, "_said", "_given")
    )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Regression on candidate features, with length ratios centered on each language pair's median."""

    usual_ratios: DataFrame
    regression: LinearRegressionModel | None

    @classmethod
    def fit(cls, candidates: DataFrame) -> QualityModel:
        """Fit the model on the rows of `extract_candidate_features` with a `rating` from 0 to 100."""
        rated = candidates.filter(F.col("rating").between(0, 100))
        median = F.percentile_approx(
            F.when(F.col("has_source"), F.col("log_ratio")), 0.5
        )
        median_ratios = materialize(
            rated.groupBy(*_LANGUAGE_COLUMNS).agg(median.alias("_usual")), "ratios"
        )
        with_medians = skew_join(rated, median_ratios, _LANGUAGE_COLUMNS, "left")
        return cls(median_ratios, _build_features().fit(with_medians, F.col("rating")))

    def predict(self, candidates: DataFrame) -> DataFrame:
        """Add `predicted_rating`, from 0 to 100, or null if there was no training data."""
        with_medians = skew_join(
            candidates, self.usual_ratios, _LANGUAGE_COLUMNS, "left"
        )
        predictions = _build_features().predict(
            self.regression, with_medians, "predicted_rating"
        )
        rating = clamp(F.col("predicted_rating"), 0.0, 100.0)
        return predictions.withColumn("predicted_rating", rating).drop("_usual")


def _build_features() -> Features:
    centered_ratio = F.col("log_ratio") - F.coalesce("_usual", F.lit(0.0))
    is_comparable = F.col("has_source") & ~F.col("empty")
    comparisons = [
        *map(F.col, _COMPARISON_FEATURES),
        *linear_spline_basis(centered_ratio, _LOG_RATIO_KNOTS),
    ]
    return Features(
        numbers=[
            F.col("empty"),
            F.col("has_source"),
            *(
                F.when(is_comparable, value.cast("double")).otherwise(0.0)
                for value in comparisons
            ),
        ],
        categories=[
            F.concat_ws(" ", "model_id", "quantization"),
            F.col("trg_language"),
        ],
    )

"""Per-row ML predictions and the jobs that use them.

Where a result has a `held_out` column, one in five rows was excluded from training so that
the predictions can be evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.learning.language import LanguageDetector
from sparklingo.learning.latency import LatencyModel, extract_call_features
from sparklingo.learning.quality import QualityModel, extract_candidate_features
from sparklingo.operators.joins import skew_join
from sparklingo.operators.translate import translate_columns
from sparklingo.queries.presets import make_dry_run_translator
from sparklingo.session import materialize
from sparklingo.sources.tables import TEXT_COLUMNS, read_table, read_tables

_HOLDOUT_MODULUS = 5


def detect_source_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language detector on the `lang` labels and predict the language of each problem."""
    labeled_df = _with_holdout_flag(
        read_table(spark, data_dir, "dataset_rows"), "row_id"
    )
    detector = LanguageDetector.fit(
        labeled_df.filter(~F.col("held_out")), "problem", "lang"
    )
    inference_df = _with_holdout_flag(
        read_table(spark, data_dir, "dataset_rows", spread=True), "row_id"
    )
    return detector.predict(inference_df, "problem").select(
        "row_id", "held_out", "src_language"
    )


def translate_detected_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each problem from its declared language, falling back to the detected one."""
    detector = LanguageDetector.fit(
        read_table(spark, data_dir, "dataset_rows"), "problem", "lang"
    )
    source_df = detector.predict(
        read_table(spark, data_dir, "dataset_rows", spread=True), "problem"
    )
    source_df = source_df.withColumn(
        "src_language", F.coalesce("lang", "src_language", F.lit("English"))
    )
    translated_df = translate_columns(
        source_df, ["problem"], make_dry_run_translator(src=F.col("src_language"))
    )
    is_declared = F.isnotnull("lang").alias("declared")
    return translated_df.select(
        "row_id", "src_language", is_declared, "problem_Vietnamese"
    )


def estimate_translation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a reference-free quality model on human ratings and score every candidate."""
    segments_df = read_table(spark, data_dir, "eval_segments").drop("reference_text")
    candidates_df = read_table(spark, data_dir, "eval_candidates", spread=True)
    features_df = extract_candidate_features(
        skew_join(candidates_df, segments_df, ["segment_id"])
    )
    labeled_df = _with_holdout_flag(
        materialize(features_df, "candidate-signs"), "segment_id"
    )
    model = QualityModel.fit(labeled_df.filter(~F.col("held_out")))
    return model.predict(labeled_df.drop("rating")).select(
        "candidate_id", "held_out", "predicted_rating"
    )


def predict_call_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a latency model on call text and settings, and predict each model call's latency."""
    features_df = extract_call_features(
        *read_tables(spark, data_dir, "model_outputs", "translation_runs")
    )
    calls_df = _with_holdout_flag(materialize(features_df, "call-sizes"), "row_id")
    model = LatencyModel.fit(calls_df.filter(~F.col("held_out")))
    return model.predict(calls_df.drop("latency_ms")).select(
        "output_id", "held_out", "predicted_ms"
    )


def forecast_run_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the model calls and hours that each requested run needs for its whole split."""
    calls_df, runs_df = read_tables(
        spark, data_dir, "model_outputs", "translation_runs"
    )
    model = LatencyModel.fit(
        materialize(extract_call_features(calls_df, runs_df), "call-sizes")
    )
    source_df = read_table(spark, data_dir, "dataset_rows", spread=True)
    return model.forecast(runs_df, source_df, TEXT_COLUMNS)


def _with_holdout_flag(df: DataFrame, id_column: str) -> DataFrame:
    return df.withColumn("held_out", F.col(id_column) % _HOLDOUT_MODULUS == 0)

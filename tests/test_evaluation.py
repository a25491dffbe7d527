"""Tests for reference-based translation metrics and for the ML models on holdout data."""

import math
from collections import defaultdict
from statistics import fmean, median, mode

import pytest
from pyspark.sql import functions as F

from sparklingo.evaluation import metrics
from sparklingo.functions.text import has_content, word_count
from sparklingo.learning.language import LanguageDetector
from sparklingo.learning.latency import LatencyModel, extract_call_features
from sparklingo.operators.reshape import unpivot_to_cells
from sparklingo.operators.runs import (
    RUN_SPLIT_KEY,
    select_requestable_rows,
    with_defaults,
)
from sparklingo.queries import predictions, quality
from sparklingo.sources.tables import (
    SCHEMAS,
    TEXT_COLUMNS,
    read_table,
    read_tables,
    table_path,
)
from tests import plain
from tests.frames import make_df, read_stored_rows, make_text_df, values

# Maps each ML query to its label table, label column and train/holdout split column.
LABEL_SPECS = {
    predictions.detect_source_language: ("dataset_rows", "lang", "row_id"),
    predictions.estimate_translation_quality: (
        "eval_candidates",
        "rating",
        "segment_id",
    ),
    predictions.predict_call_latency: ("model_outputs", "latency_ms", "row_id"),
}
parametrize_ml_queries = pytest.mark.parametrize(
    "query", LABEL_SPECS, ids=lambda query: query.__name__
)


def test_bleu_and_chrf_match_hand_computed_scores(spark):
    segments = make_df(
        spark, SCHEMAS["eval_segments"], [(1, "en", "vi", "-", "a b c d e")]
    )
    candidate_texts = ["a b c d e", "a b c d", "a b c", None]
    candidates = [
        (i, 1, f"model {i}", "none", text) for i, text in enumerate(candidate_texts)
    ]
    candidates = make_df(spark, SCHEMAS["eval_candidates"], candidates)
    bleu = values(metrics.corpus_bleu(segments, candidates), "bleu", by="model_id")
    assert bleu == pytest.approx([100, 100 * math.exp(1 - 5 / 4), 0, 0])
    recalls = [1, fmean([4 / 5, 3 / 4, 2 / 3, 1 / 2]), fmean([3 / 5, 2 / 4, 1 / 3]), 0]
    chrf = values(metrics.segment_chrf(segments, candidates), "chrf", by="candidate_id")
    assert chrf == pytest.approx([500 * recall / (4 + recall) for recall in recalls])


def test_compares_quantizations_on_paired_segments(spark, data_dir):
    segments = {
        row["segment_id"]: row for row in read_stored_rows(data_dir, "eval_segments")
    }
    latest_candidates = {
        (row["segment_id"], row["model_id"], row["quantization"]): row["candidate_text"]
        or ""
        for row in sorted(
            read_stored_rows(data_dir, "eval_candidates"),
            key=lambda row: row["candidate_id"],
        )
    }
    pairs_by_system = defaultdict(list)
    for (segment_id, model_id, quantization), text in latest_candidates.items():
        reference = segments.get(segment_id, {}).get("reference_text")
        baseline = latest_candidates.get((segment_id, model_id, "none"))
        if quantization != "none" and None not in (reference, baseline):
            edits = [
                plain.edit_distance(candidate.split(), reference.split())
                for candidate in (text, baseline)
            ]
            language = segments[segment_id]["trg_language"]
            pairs_by_system[model_id, quantization, language].append(
                (*edits, len(reference.split()))
            )

    expected = []
    for system, pairs in pairs_by_system.items():
        signs = [
            (quantized > baseline) - (quantized < baseline)
            for quantized, baseline, _ in pairs
        ]
        *edits, n_words = map(sum, zip(*pairs))
        error_rates = [total / n_words if n_words else None for total in edits]
        expected.append(
            (*system, len(pairs), *map(signs.count, (-1, 0, 1)), *error_rates)
        )
    assert sorted(quality.compare_quantizations(spark, data_dir).collect()) == sorted(
        expected
    )


def get_train_and_holdout_rows(spark, data_dir, query):
    """Return the query's training and holdout rows, each with its `predicted` value added."""
    table, _, split_col = LABEL_SPECS[query]
    result_df = query(spark, data_dir)
    predicted_by_id = {row[0]: row[2] for row in result_df.collect()}
    rows = {row[result_df.columns[0]]: row for row in read_stored_rows(data_dir, table)}
    rows = [{**rows[key], "predicted": value} for key, value in predicted_by_id.items()]
    return (
        [row for row in rows if (row[split_col] % 5 == 0) == is_holdout]
        for is_holdout in (False, True)
    )


def test_language_detection_beats_majority_class_baseline(spark, data_root):
    query = predictions.detect_source_language
    train_rows, holdout_rows = get_train_and_holdout_rows(
        spark, f"{data_root}/sf0.01", query
    )
    majority_lang = mode(row["lang"] for row in train_rows if row["lang"])
    eval_rows = [
        row
        for row in holdout_rows
        if row["lang"] and len((row["problem"] or "").strip()) >= 40
    ]
    assert len(eval_rows) >= 200
    n_errors = sum(row["predicted"] != row["lang"] for row in eval_rows)
    assert n_errors <= sum(row["lang"] != majority_lang for row in eval_rows) / 5
    for row in holdout_rows:
        assert (row["predicted"] is not None) == plain.has_content(row["problem"])


def test_rating_prediction_beats_mean_baseline(spark, data_root):
    query = predictions.estimate_translation_quality
    train_rows, holdout_rows = (
        [row for row in rows if row["rating"] in range(101)]
        for rows in get_train_and_holdout_rows(spark, f"{data_root}/sf0.01", query)
    )
    mean_rating = fmean(row["rating"] for row in train_rows)
    assert len(holdout_rows) >= 100
    assert all(0 <= row["predicted"] <= 100 for row in holdout_rows)
    mae = fmean(abs(row["predicted"] - row["rating"]) for row in holdout_rows)
    assert mae <= 0.8 * fmean(abs(mean_rating - row["rating"]) for row in holdout_rows)


def test_latency_prediction_beats_median_baseline(spark, data_root):
    query = predictions.predict_call_latency
    train_rows, holdout_rows = (
        [row for row in rows if row["error"] is None and (row["latency_ms"] or 0) > 0]
        for rows in get_train_and_holdout_rows(spark, f"{data_root}/sf0.01", query)
    )
    median_latency = median(row["latency_ms"] for row in train_rows)
    assert len(holdout_rows) >= 100
    log_mae = fmean(
        abs(math.log(row["predicted"] / row["latency_ms"])) for row in holdout_rows
    )
    assert log_mae <= 0.6 * fmean(
        abs(math.log(median_latency / row["latency_ms"])) for row in holdout_rows
    )


def copy_workspace_with_masked_labels(spark, data_dir, tmp_path, query, *, held_out):
    """Copy the workspace, keeping only holdout labels if `held_out`, else only training labels."""
    table, label_col, split_col = LABEL_SPECS[query]
    masked_label = F.when((F.col(split_col) % 5 == 0) == held_out, F.col(label_col))
    for name in (table, "eval_segments", "translation_runs"):
        df = read_table(spark, data_dir, name)
        df = df.withColumn(label_col, masked_label) if name == table else df
        df.write.parquet(table_path(str(tmp_path), name))
    return str(tmp_path)


@parametrize_ml_queries
def test_holdout_labels_do_not_leak_into_predictions(spark, odd_dir, tmp_path, query):
    masked_dir = copy_workspace_with_masked_labels(
        spark, odd_dir, tmp_path, query, held_out=False
    )
    expected = [row[2] for row in sorted(query(spark, odd_dir).collect())]
    actual = [row[2] for row in sorted(query(spark, masked_dir).collect())]
    assert any(expected)
    assert actual == pytest.approx(expected)


@parametrize_ml_queries
def test_predictions_are_null_without_training_rows(spark, odd_dir, tmp_path, query):
    masked_dir = copy_workspace_with_masked_labels(
        spark, odd_dir, tmp_path, query, held_out=True
    )
    assert {row[2] for row in query(spark, masked_dir).collect()} == {None}


def test_uses_detected_language_only_when_none_is_declared(spark, data_dir):
    rows = {row["row_id"]: row for row in read_stored_rows(data_dir, "dataset_rows")}
    labels = {row["lang"] for row in rows.values()} - {None}
    actual = predictions.translate_detected_languages(spark, data_dir).collect()
    assert len(actual) == len(rows)
    for row_id, language, is_declared, translation in actual:
        assert is_declared == (rows[row_id]["lang"] is not None)
        assert language in ([rows[row_id]["lang"]] if is_declared else labels)
        assert translation == plain.translation(rows[row_id]["problem"])


def test_run_time_forecast_sums_per_cell_predictions(spark, sample_dir):
    table_names = ("model_outputs", "translation_runs", "dataset_rows")
    calls, runs, rows = read_tables(spark, sample_dir, *table_names)
    cells = unpivot_to_cells(select_requestable_rows(rows), RUN_SPLIT_KEY, TEXT_COLUMNS)
    text = F.col("text")
    requested_cells = (
        cells.join(with_defaults(runs), list(RUN_SPLIT_KEY))
        .filter(
            has_content(text) & F.array_contains("column_names", F.col("column_name"))
        )
        .withColumns({"n_chars": F.length(text), "n_words": word_count(text)})
    )
    predicted = LatencyModel.fit(extract_call_features(calls, runs)).predict(
        requested_cells
    )
    totals = predicted.groupBy("run_id").agg(
        F.count("*"), F.sum("predicted_ms") / 3.6e6
    )
    expected = {row[0]: row[1:] for row in totals.collect()}
    actual = predictions.forecast_run_time(spark, sample_dir).collect()
    assert len(actual) == runs.count() > len(expected) > 0
    for row in actual:
        assert row[1:] == pytest.approx(expected.get(row.run_id, (0, 0)))


def test_detects_language_written_without_spaces(spark):
    examples = [
        ("the cat sat", "English"),
        ("猫が座った", "Japanese"),
        ("die Katze", "German"),
    ]
    train_df = make_df(spark, "text string, lang string", examples)
    detector = LanguageDetector.fit(train_df, "text", "lang")
    result_df = detector.predict(
        make_text_df(spark, ["座った猫", "THE CAT", " "]), "text"
    )
    assert values(result_df, "src_language") == ["Japanese", "English", None]


def test_language_detector_supports_high_cardinality_labels(spark):
    words = [
        "".join(chr(ord("a") + int(digit)) for digit in f"{n:03d}") for n in range(520)
    ]
    train_df = make_df(
        spark, "id long, text string, lang string", zip(range(520), words, words)
    )
    result_df = LanguageDetector.fit(train_df, "text", "lang").predict(train_df, "text")
    assert values(result_df, "src_language") == words

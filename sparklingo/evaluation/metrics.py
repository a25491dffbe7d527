"""Reference-based translation metrics over the eval_segments and eval_candidates tables.

A system is a (model, quantization) pair. Null candidate text is treated as an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.overlap import edit_distance, ngram_matches
from sparklingo.functions.text import SPACE, words
from sparklingo.operators.joins import skew_join
from sparklingo.operators.reshape import get_latest_rows
from sparklingo.session import repartition_evenly

SYSTEM_COLUMNS = ("model_id", "quantization")
FULL_PRECISION = "none"
BLEU_MAX_ORDER = 4
CHRF_MAX_ORDER = 6
CHRF_BETA = 2


def corpus_bleu(segments: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute unsmoothed corpus BLEU (Papineni et al., 2002) per system and language pair, 0-100."""
    pairs_df = _join_references(_get_latest_candidates(candidates), segments).select(
        *SYSTEM_COLUMNS,
        "src_language",
        "trg_language",
        words(F.col("candidate_text")).alias("_candidate"),
        words(F.col("reference_text")).alias("_reference"),
    )
    matches = ngram_matches(F.col("_candidate"), F.col("_reference"), BLEU_MAX_ORDER)
    length = F.size("_candidate")
    precisions = [
        F.try_divide(
            F.sum(F.col("_matches")[n]), F.sum(F.greatest(length - n, F.lit(0)))
        )
        for n in range(BLEU_MAX_ORDER)
    ]
    candidate_words = F.sum(length)
    reference_words = F.sum(F.size("_reference"))
    log_brevity_penalty = F.least(
        1 - F.try_divide(reference_words, candidate_words), F.lit(0.0)
    )
    # Spark returns null for log(0), so an n-gram order with no matches makes the score null.
    score = 100 * F.exp(
        log_brevity_penalty + sum(map(F.log, precisions)) / BLEU_MAX_ORDER
    )
    return (
        pairs_df.withColumn("_matches", matches)
        .groupBy(*SYSTEM_COLUMNS, "src_language", "trg_language")
        .agg(
            F.count("*").alias("n_segments"),
            candidate_words.alias("candidate_words"),
            reference_words.alias("reference_words"),
            F.coalesce(score, F.lit(0.0)).alias("bleu"),
        )
    )


def segment_chrf(segments: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute chrF (Popovic, 2015) per candidate, 0-100, or null if there is no reference.

    chrF compares character n-grams with whitespace removed, so it needs no word segmentation.
    """

    def remove_whitespace(text: Column) -> Column:
        return F.regexp_replace(text, SPACE, "")

    joined_df = skew_join(candidates, segments, ["segment_id"], "left")
    pairs_df = repartition_evenly(joined_df, "candidate_id").select(
        "candidate_id",
        "segment_id",
        remove_whitespace(F.coalesce("candidate_text", F.lit(""))).alias("_candidate"),
        remove_whitespace(F.col("reference_text")).alias("_reference"),
    )
    counts_df = pairs_df.select(
        "candidate_id",
        "segment_id",
        ngram_matches(F.col("_candidate"), F.col("_reference"), CHRF_MAX_ORDER).alias(
            "_matches"
        ),
        F.length("_candidate").alias("_produced"),
        F.length("_reference").alias("_wanted"),
    )
    effective_order = F.least("_produced", "_wanted", F.lit(CHRF_MAX_ORDER))

    def mean_rate(length: Column) -> Column:
        match_rates = (
            F.when(
                effective_order > n, F.try_divide(F.col("_matches")[n], length - n)
            ).otherwise(0)
            for n in range(CHRF_MAX_ORDER)
        )
        return F.try_divide(sum(match_rates), effective_order)

    rates = {
        "_precision": mean_rate(F.col("_produced")),
        "_recall": mean_rate(F.col("_wanted")),
    }
    precision, recall = map(F.col, rates)
    beta_sq = CHRF_BETA**2
    score = F.try_divide(
        100 * (1 + beta_sq) * precision * recall, beta_sq * precision + recall
    )
    chrf = F.when(F.col("_wanted").isNotNull(), F.coalesce(score, F.lit(0.0)))
    return counts_df.withColumns(rates).select(
        "candidate_id", "segment_id", chrf.alias("chrf")
    )


def compare_quantizations(segments: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compare the word error rate of each quantized system with its full-precision baseline.

    Only segments translated by both are included, so the two rates are directly comparable.
    """
    tokens = {
        "_found": words(F.col("candidate_text")),
        "_wanted": words(F.col("reference_text")),
    }
    pairs_df = _join_references(
        _get_latest_candidates(candidates), segments
    ).withColumns(tokens)
    edits = edit_distance(F.col("_found"), F.col("_wanted"))
    is_baseline = F.col("quantization") == FULL_PRECISION
    system_edits = F.struct("quantization", "_quantized")
    # A model has one candidate per segment and quantization, so the collected lists stay small.
    distances_df = (
        pairs_df.withColumn("_quantized", edits)
        .groupBy(
            "model_id", "segment_id", "trg_language", F.size("_wanted").alias("_words")
        )
        .agg(
            F.max(F.when(is_baseline, F.col("_quantized"))).alias("_full"),
            F.collect_list(F.when(~is_baseline, system_edits)).alias("_others"),
        )
        .filter(F.isnotnull("_full"))
        .select("*", F.inline("_others"))
    )
    edit_delta = F.col("_quantized") - F.col("_full")
    return distances_df.groupBy(*SYSTEM_COLUMNS, "trg_language").agg(
        F.count("*").alias("n_pairs"),
        F.count_if(edit_delta < 0).alias("n_better"),
        F.count_if(edit_delta == 0).alias("n_same"),
        F.count_if(edit_delta > 0).alias("n_worse"),
        F.try_divide(F.sum("_quantized"), F.sum("_words")).alias("error_rate"),
        F.try_divide(F.sum("_full"), F.sum("_words")).alias("full_error_rate"),
    )


def _get_latest_candidates(candidates: DataFrame) -> DataFrame:
    filled_df = candidates.fillna({"candidate_text": ""}).drop("rating")
    return get_latest_rows(filled_df, ["segment_id", *SYSTEM_COLUMNS], ["candidate_id"])


def _join_references(candidates: DataFrame, segments: DataFrame) -> DataFrame:
    references_df = segments.filter(F.col("reference_text").isNotNull())
    return repartition_evenly(
        skew_join(candidates, references_df, ["segment_id"]), "candidate_id"
    )

"""Quality filtering that rejects statistical outliers within each language and source.

Fixed thresholds do not generalise across languages and site types. Instead, each cohort gets its
own robust mean and covariance, and documents are scored by their Mahalanobis distance from that
estimate. The implementation uses only DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.llm.frames import WHITE_SPACE, WORD_PATTERN, join_on_expressions, let
from sparklingo.llm.robust import RobustModel, chi_square_quantile
from sparklingo.operators.joins import broadcast_if_small, skew_join
from sparklingo.session import materialize, scratch_tables

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# Maps each feature, transformed to be roughly normal, to its standard deviation floor.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / n_words)": 0.05,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_marks / word_chars)": 0.04,
    "sqrt(n_short_words / n_words)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.2,
}
# Word count at which the sampling variance of these ratios equals their variance in the cohort.
_NOISY_WORDS = 50


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return text statistics for each row, with its `doc_id`, `lang`, `source` and text hash.

    All counts are 0 for null text:

    - `n_words`, `word_chars`: words and the characters in them.
    - `n_symbols`: characters among `#*$%&|<>`.
    - `n_capitals`: uppercase letters.
    - `n_marks`: all punctuation and symbols.
    - `n_short_words`: words of up to three characters.
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier one.
    - `n_repeat_words`: words inside 5-grams that occur more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    )
    tokenized_df = documents.select(
        "doc_id",
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        F.xxhash64("text").alias("text_key"),
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
        # Strip lowercase letters and spaces (most of the text) so three of the counts scan less.
        F.regexp_replace(text, "[a-z ]+", "").alias("rest"),
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("rest", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("rest", F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count("rest", F.lit(r"[\p{P}\p{S}]")),
        "n_short_words": F.size(F.filter("words", lambda word: F.length(word) <= 3)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    count_cols = (expr.cast("long").alias(name) for name, expr in count_exprs.items())
    return tokenized_df.select("doc_id", "lang", "source", "text_key", *count_cols)


def evaluate_quality(
    documents: DataFrame, confidence: float = 0.9999, min_cohort_size: int = 50
) -> DataFrame:
    """Return `compute_text_statistics` plus `base_failed`, the squared `distance` and `kept`.

    A text fails the base rules if it has fewer than 10 words, which includes null and empty text,
    or if more than 20% of its words are in repeated 5-grams. These rows have a null distance and
    are excluded from fitting. Other rows are kept if their distance is within the `confidence`
    chi-square quantile, with a looser cutoff for short texts.

    A null language or source is treated as a regular value. If a language and source pair has
    fewer than `min_cohort_size` rows, its cohort falls back to the whole language, and then to the
    whole corpus. Duplicate rows are all counted and get the same result. Other columns are
    ignored, and empty input produces an empty result.
    """
    with scratch_tables(documents.sparkSession):
        stats_df = materialize(compute_text_statistics(documents), "text-statistics")
        return materialize(
            _apply_quality_filters(stats_df, confidence, min_cohort_size),
            "verdicts",
            keep=True,
        )


def drop_low_quality(documents: DataFrame, confidence: float = 0.9999) -> DataFrame:
    """Drop the rows that `evaluate_quality` rejects, preserving all input columns."""
    rejected_df = evaluate_quality(documents, confidence).filter("NOT kept")
    content_hash = F.xxhash64("text_key", _cohort_ids()[0]).alias("content")
    rejected_keys = materialize(rejected_df.select("doc_id", content_hash), "rejected")
    join_keys = {
        "doc_id": F.col("doc_id"),
        "content": F.xxhash64(F.xxhash64("text"), _cohort_ids()[0]),
    }
    return join_on_expressions(
        documents,
        broadcast_if_small(rejected_keys, rejected_keys.count()),
        join_keys,
        "left_anti",
    )


def _apply_quality_filters(
    stats_df: DataFrame, confidence: float, min_cohort_size: int
) -> DataFrame:
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    stats_df = stats_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
    features_df = materialize(
        _add_feature_vectors(stats_df.filter("NOT base_failed"), min_cohort_size),
        "vectors",
    )

    used_cohorts = materialize(features_df.select("cohort").distinct(), "cohorts")
    n_cohorts = used_cohorts.count()
    memberships = features_df.withColumn("cohort", F.explode(_cohort_ids()))
    model = RobustModel(list(FEATURES.values()))
    estimates = model.fit(
        skew_join(
            memberships,
            broadcast_if_small(used_cohorts, n_cohorts),
            ["cohort"],
            "left_semi",
        )
    )
    cutoff = chi_square_quantile(confidence, len(FEATURES)) * (
        1 + _NOISY_WORDS / n_words
    )
    scored_df = model.distances(features_df, estimates, n_cohorts).select(
        *stats_df.columns, "distance", (F.col("distance") <= cutoff).alias("kept")
    )
    failed_df = stats_df.filter("base_failed").withColumn("kept", F.lit(False))
    return scored_df.unionByName(failed_df, allowMissingColumns=True)


def _cohort_ids() -> Column:
    """Return a row's three cohort IDs: language and source, language only, and whole corpus."""
    cohort_keys = F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
    return F.array(
        *(F.xxhash64(F.to_json(F.slice(cohort_keys, 1, depth))) for depth in (2, 1, 0))
    )


def _add_feature_vectors(stats_df: DataFrame, min_cohort_size: int) -> DataFrame:
    """Add the feature columns (`x0`, `x1`, etc.) and the `cohort` each row is scored against."""
    source_counts = stats_df.groupBy("lang", "source").agg(
        F.count("*").alias("in_source")
    )
    language_counts = stats_df.groupBy("lang").agg(F.count("*").alias("in_language"))
    cohort_level = F.when(F.col("in_source") >= min_cohort_size, 0).when(
        F.col("in_language") >= min_cohort_size, 1
    )
    cohorts = skew_join(
        source_counts, language_counts, ["lang"], nulls_match=True
    ).select(
        "lang",
        "source",
        F.get(_cohort_ids(), cohort_level.otherwise(2)).alias("cohort"),
    )
    feature_exprs = (f"{feature} AS x{axis}" for axis, feature in enumerate(FEATURES))
    joined_df = skew_join(stats_df, cohorts, ["lang", "source"], nulls_match=True)
    return joined_df.selectExpr("*", *feature_exprs)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of `REPEAT_WINDOW` words that occurs more than once.

    Most texts have no repeats, which a cheap check on the n-gram hashes confirms. N-gram strings
    are built and sorted only for the remaining texts.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram_words(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram_words(start)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(duplicate_starts, index - 1), F.lit(REPEAT_WINDOW)
            )

        return F.aggregate(
            F.transform(duplicate_starts, count_new_words),
            F.lit(0),
            lambda acc, n: acc + n,
        )

    ngram_hashes = F.transform(
        starts, lambda start: F.xxhash64(*get_ngram_words(start))
    )
    n_ngrams = F.size(words) - REPEAT_WINDOW + 1
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(ngram_hashes)) == n_ngrams, 0)
        .otherwise(
            let(
                let(
                    F.sort_array(F.transform(starts, build_ngram)),
                    find_duplicate_starts,
                ),
                count_covered,
            )
        )
    )

"""Per-cell language detection, so that multilingual or unlabelled datasets get the right prompts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.names import column
from sparklingo.functions.text import has_content
from sparklingo.operators.joins import skew_join
from sparklingo.session import repartition_evenly, materialize

# Splits words into pieces of up to four letters. Caseless scripts are split into single letters,
# since many of them are written without spaces.
_WORD_PIECE_PATTERN = r"\p{Lo}|\p{L}{1,4}"
_SMOOTHING = 0.1
_TEXT_KEY = "_text_key"


@dataclass(frozen=True, eq=False)
class LanguageDetector:
    """Naive Bayes classifier over word pieces; trains in one pass and tolerates some label noise.

    The model is stored as two DataFrames and applied with joins, so it scales to any number of
    languages. `pieces` holds the weight of each observed (piece, language) pair, and `languages`
    holds each language's log prior and per-piece normalization cost. `commonest` is the most
    frequent language, or None if there were no training examples.
    """

    pieces: DataFrame
    languages: DataFrame
    commonest: str | None

    @classmethod
    def fit(
        cls, df: DataFrame, text_column: str, label_column: str
    ) -> LanguageDetector:
        """Fit the model on rows with a non-null label and non-blank text.

        Examples are deduplicated so that repeated boilerplate does not dominate its language.
        """
        text = column(text_column).alias("text")
        label = column(label_column).alias("language")
        examples_df = df.select(text, label).dropna().filter(has_content(F.col("text")))
        # Append an empty sentinel piece to every example; its count is the number of examples.
        piece = F.explode(
            F.array_append(_extract_word_pieces(F.col("text")), "")
        ).alias("piece")
        pieces_df = repartition_evenly(examples_df.distinct(), "text").select(
            "language", piece
        )
        counts_df = materialize(
            pieces_df.groupBy("piece", "language").count(), "piece-counts"
        )

        is_piece = F.col("piece") != ""
        count = F.col("count")
        vocab_size = counts_df.select("piece").distinct().count()
        total_pieces = F.zeroifnull(F.sum(F.when(is_piece, count)))
        languages_df = counts_df.groupBy("language").agg(
            _fixed_point_log(F.sum(F.when(~is_piece, count))).alias("prior"),
            _fixed_point_log(total_pieces / _SMOOTHING + vocab_size).alias("cost"),
        )
        languages_df = materialize(languages_df, "languages")
        most_common = languages_df.orderBy(F.desc("prior"), "language").first()
        weights_df = counts_df.filter(is_piece).withColumn(
            "weight", _fixed_point_log(count / _SMOOTHING + 1)
        )
        return cls(
            weights_df.drop("count"), languages_df, most_common and most_common.language
        )

    def predict(
        self, df: DataFrame, text_column: str, name: str = "src_language"
    ) -> DataFrame:
        """Add the predicted language as column `name`; null for blank text or an empty model.

        Picks the highest-scoring language among those that share a piece with the text, falling
        back to the most frequent language.
        """
        text = column(text_column)
        keyed_df = df.withColumn(_TEXT_KEY, F.xxhash64(text))
        texts_df = repartition_evenly(
            keyed_df.select(_TEXT_KEY, text.alias("text")).distinct(), _TEXT_KEY
        )
        pieces_df = texts_df.select(
            _TEXT_KEY, _extract_word_pieces(F.col("text")).alias("pieces")
        ).select(
            _TEXT_KEY,
            F.size("pieces").alias("n_pieces"),
            F.explode_outer("pieces").alias("piece"),
        )
        candidates_df = (
            skew_join(pieces_df, self.pieces, ["piece"])
            .groupBy(_TEXT_KEY, "n_pieces", "language")
            .agg(F.sum("weight").alias("weight"))
        )
        score = F.col("prior") + F.col("weight") - F.col("n_pieces") * F.col("cost")
        predictions_df = (
            skew_join(candidates_df, self.languages, ["language"])
            .groupBy(_TEXT_KEY)
            .agg(F.max(F.struct(score, "language"))["language"].alias("_language"))
        )
        language = F.coalesce("_language", F.lit(self.commonest))
        return (
            skew_join(keyed_df, predictions_df, [_TEXT_KEY], "left")
            .withColumn(name, F.when(has_content(text), language))
            .drop(_TEXT_KEY, "_language")
        )


def _extract_word_pieces(text: Column) -> Column:
    """Extract distinct lowercase word pieces, so repeats in a long text add no extra weight."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PIECE_PATTERN), 0)
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log scaled by 1e6 as a long, so sums are deterministic in any order."""
    return (F.log(value) * 1e6).cast("long")

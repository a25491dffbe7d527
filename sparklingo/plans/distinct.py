"""Deduplicate cell texts so that each distinct text is translated only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklingo.functions.names import column
from sparklingo.functions.text import has_content
from sparklingo.operators.reshape import unpivot_to_cells
from sparklingo.operators.translate import Translator, validate_columns
from sparklingo.plans.saved_cells import translate_with_checkpoints
from sparklingo.session import task_count, new_scratch_dir


def translate_deduplicated(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    translator: Translator,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Return one row per cell with its `translation`, `error` and `n_sharing`.

    `n_sharing` is the number of cells with the same text. It is 0 for null and blank cells, which
    need no model call.

    Texts are deduplicated before the shuffle and translated once in checkpointed waves, so neither
    later actions nor reruns with the same `checkpoint_dir` call the model again. Results are joined
    back on the SHA-256 of the text. The join is salted to avoid skew, and each result is replicated
    only for the salts its cells use: a frequent text is spread across all tasks, while a rare one
    is shuffled once.
    """
    validate_columns(df.schema, columns, translator)
    n_salts = task_count(df.sparkSession)
    text = F.col("text")
    key_cols = [column(name) for name in key]
    digest = F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b"")).alias("_digest")
    cells_df = unpivot_to_cells(df, key, columns).withColumn(
        "_salt", F.pmod(F.xxhash64(*key_cols), F.lit(n_salts))
    )

    distinct_df = cells_df.groupBy("text").agg(
        F.count("*").alias("_copies"), F.collect_set("_salt").alias("_salts")
    )
    work_dir = checkpoint_dir or new_scratch_dir(df.sparkSession, "distinct-texts")
    n_cells = df.count() * len(columns)
    salted_df = translate_with_checkpoints(
        distinct_df, [], "text", translator, work_dir, at_most=n_cells
    ).select(
        digest,
        F.explode("_salts").alias("_salt"),
        "translation",
        "error",
        F.when(has_content(text), F.col("_copies")).otherwise(0).alias("n_sharing"),
    )
    return (
        cells_df.select(*key_cols, "column_name", digest, "_salt")
        .join(salted_df, ["_digest", "_salt"])
        .drop("_digest", "_salt")
    )

"""An incrementally refreshed translation store that retranslates only changed cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.operators.reshape import unpivot_to_cells
from sparklingo.operators.translate import Translator, validate_columns
from sparklingo.plans.saved_cells import translate_with_checkpoints
from sparklingo.sources import filesystem
from sparklingo.sources.keyed import BATCH_COL, KeyedTable

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
DELETED = "deleted"


class TranslationStore:
    """Stores each cell's `translation` and source `text`, keyed by row `key` and `column_name`.

    Each target language has its own table under `root`. The model may change between refreshes.
    """

    def __init__(
        self, spark: SparkSession, root: str, translator: Translator, key: Sequence[str]
    ):
        self._translator = translator
        self._key = list(key)
        self._cell = [*key, "column_name"]
        language_dir = filesystem.make_folder_name(translator.trg, translator.trg)
        self._root = f"{root}/{language_dir}"
        self._table = KeyedTable(spark, self._root, self._cell)

    def seed(self, cells_df: DataFrame) -> None:
        """Start the store from translations made elsewhere, unless it exists already."""
        seed_df = cells_df.select(
            *self._cell, "text", F.lit(INSERTED).alias("action"), "translation"
        )
        self._table.upsert(
            seed_df.withColumn("error", F.lit(None).cast("string")), batch=0
        )

    def read(self) -> DataFrame:
        """The cells now in the store, with the `error` of any that could not be translated."""
        return self._table.read().filter(F.col("action") != DELETED).drop("action")

    def refresh(self, source: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Merge changes from `source` into the store and return each cell with its `action`.

        Only inserted and updated cells are sent to the model, and only changes are written. A cell
        whose last translation failed is retried as an update. An interrupted refresh leaves the
        store unchanged, and the next one resumes from the last checkpointed wave.
        """
        validate_columns(source.schema, columns, self._translator)
        current_df = unpivot_to_cells(source, self._key, columns)
        if self._table.last_batch() is None:
            self.seed(current_df.limit(0).withColumn("translation", F.col("text")))
        stored_df = self.read().select(
            *self._cell, F.struct("text", "error").alias("_old")
        )

        old = F.col("_old")
        action = (
            F.when(F.isnull("_in_source"), DELETED)
            .when(old.isNull(), INSERTED)
            .when(
                ~old["text"].eqNullSafe(F.col("text")) | old["error"].isNotNull(),
                UPDATED,
            )
        )
        changes_df = (
            current_df.withColumn("_in_source", F.lit(True))
            .join(stored_df, self._cell, "full")
            .select(*self._cell, "text", action.alias("action"))
            .filter(F.col("action").isNotNull())
        )
        batch_id = self._table.last_batch() + 1
        checkpoint_dir = f"{self._root}/_refresh-{batch_id}"
        n_cells = source.count() * len(columns)
        translated_df = translate_with_checkpoints(
            changes_df,
            self._cell,
            "text",
            self._translator,
            checkpoint_dir,
            at_most=n_cells,
        )
        self._table.upsert(translated_df, batch_id)

        is_changed = F.col(BATCH_COL) == batch_id
        return (
            self._table.read(with_batch=True)
            .filter(is_changed | (F.col("action") != DELETED))
            .withColumn("action", F.when(is_changed, F.col("action")).otherwise(KEPT))
            .drop(BATCH_COL)
        )

"""Checkpointed cell-level translation for jobs that do not need chunking."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklingo.errors import BACKEND_ERROR
from sparklingo.functions.names import column
from sparklingo.operators.joins import skew_join
from sparklingo.operators.reshape import get_latest_rows
from sparklingo.operators.translate import Translator, translate_text
from sparklingo.plans.waves import cells_per_wave
from sparklingo.session import repartition_evenly, scratch_folder
from sparklingo.sources import filesystem
from sparklingo.sources.formats import TIMESTAMP_OPTIONS
from sparklingo.sources.versions import CompactingLog

_CELL, _WAVE = "_cell_key", "_wave"


def translate_with_checkpoints(
    cells: DataFrame,
    key: Sequence[str],
    text: str,
    translator: Translator,
    checkpoint_dir: str,
    *,
    at_most: int | None = None,
) -> DataFrame:
    """Add `translation` and `error` columns for the column `text`, checkpointing each wave.

    A cell is identified by its text and its `key` columns, which must be nearly unique and include
    any language columns the translator uses. A rerun sends only cells that are not checkpointed or
    had a backend error. `at_most` is an upper bound on the number of cells and can avoid a count.
    """
    spark = cells.sparkSession
    settings = [cells.dtypes, list(key), text, translator.fingerprint]
    log = CompactingLog(
        spark, f"{checkpoint_dir}/{filesystem.make_folder_name('cells', settings)}"
    )
    key_json = F.to_json(
        F.struct(*map(column, dict.fromkeys([*key, text]))), TIMESTAMP_OPTIONS
    )
    pending = keyed_cells = cells.withColumn(_CELL, F.unhex(F.md5(key_json)))
    has_response = ~F.col("error").eqNullSafe(BACKEND_ERROR)
    resumed = bool(log.parts)
    if resumed:
        pending = skew_join(
            keyed_cells,
            log.read().filter(has_response).select(_CELL),
            [_CELL],
            "left_anti",
        )

    wave_size = cells_per_wave(spark, translator.model)
    n_cells = pending.count() if at_most is None or at_most > wave_size else at_most
    with closing(_waves(pending, math.ceil(n_cells / wave_size))) as waves:
        for wave in waves:
            log.append(
                translate_text(
                    repartition_evenly(wave, _CELL), column(text), translator
                )
            )
            log.fold()
    if not resumed:
        return log.read().drop(_CELL)
    results = get_latest_rows(
        log.read().select(_CELL, "translation", "error"), [_CELL], [has_response]
    )
    return skew_join(keyed_cells, results, [_CELL], "left").drop(_CELL)


def _waves(cells: DataFrame, n_waves: int) -> Iterator[DataFrame]:
    """Hash-partition `cells` into waves, staging multiple waves on disk to avoid recomputation."""
    if n_waves <= 1:
        yield cells
        return
    spark = cells.sparkSession
    wave_id = F.pmod(F.xxhash64(_CELL), F.lit(n_waves))
    with scratch_folder(spark, "waves") as staging_dir:
        cells.withColumn(_WAVE, wave_id).repartition(_WAVE).write.partitionBy(
            _WAVE
        ).parquet(staging_dir)
        for path in (f"{staging_dir}/{_WAVE}={wave}" for wave in range(n_waves)):
            if filesystem.exists(spark, path):
                yield spark.read.schema(cells.schema).parquet(path)

"""Translation pipeline for uploaded JSON Lines files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sparklingo.operators.translate import Translator
from sparklingo.plans.job import TranslationJob
from sparklingo.session import materialize, scratch_tables
from sparklingo.sources import uploads
from sparklingo.sources.splits import SPLIT_KEY

_LINE_ORDER = ("file_name", "line_no", "file_id")


def translate_uploads(
    files: DataFrame,
    fields: Mapping[str, str],
    columns: Sequence[str],
    translator: Translator,
    *,
    checkpoint_dir: str,
    quarantine: str,
    destination: str,
) -> DataFrame:
    """Translate the valid lines of the `.jsonl` files and write invalid lines to `quarantine`.

    The output is partitioned by config and split, and sorted by dataset, file and line. Reruns
    are idempotent: they skip checkpointed chunks and overwrite both tables.
    """
    job = TranslationJob(
        columns, translator, checkpoint_dir, _LINE_ORDER, SPLIT_KEY, "uploads"
    )
    with scratch_tables(files.sparkSession):
        parsed = uploads.parse_jsonl(
            uploads.filter_by_extension(files, ".jsonl"), fields
        )
        lines = materialize(parsed, "lines")
        uploads.quarantine(lines, "line_no", quarantine)
        result = job.run(
            lines.filter("valid").select(*SPLIT_KEY, *_LINE_ORDER, *fields)
        )
        return result.publish(
            destination, file_format="jsonl", folder_by=["config", "split"]
        )

"""Select, read and snapshot dataset splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.errors import MissingSplitError
from sparklingo.sources import filesystem, formats
from sparklingo.sources.arrow_files import read_arrow
from sparklingo.sources.layouts import find_split_paths, list_splits
from sparklingo.sources.publish import is_published, publish_dataset, read_published
from sparklingo.sources.versions import VersionedFolder

SPLIT_KEY = ("dataset", "config", "split")
DEFAULT_CONFIG = "default"
DEFAULT_SPLIT = "train"
SPLIT_FORMATS = (*formats.FORMATS, "arrow")


def select_split(
    df: DataFrame,
    split: str = DEFAULT_SPLIT,
    config: str = DEFAULT_CONFIG,
    dataset: str | None = None,
) -> DataFrame:
    """Filter to one split of `dataset`, or of all datasets if None. Names must match exactly."""
    split_df = df.filter((F.col("config") == config) & (F.col("split") == split))
    return split_df if dataset is None else split_df.filter(F.col("dataset") == dataset)


def require_split(
    df: DataFrame,
    split: str = DEFAULT_SPLIT,
    config: str = DEFAULT_CONFIG,
    dataset: str | None = None,
) -> DataFrame:
    """Like `select_split`, but raise MissingSplitError if no rows match, e.g. due to a typo."""
    split_df = select_split(df, split, config, dataset)
    if split_df.isEmpty():
        dataset_label = "any dataset" if dataset is None else f"dataset {dataset!r}"
        raise MissingSplitError(
            f"No split {split!r} in configuration {config!r} of {dataset_label}."
        )
    return split_df


def read_split(
    spark: SparkSession,
    root: str,
    split: str = DEFAULT_SPLIT,
    config: str | None = None,
    file_format: str = "parquet",
    schema: str | None = None,
) -> DataFrame:
    """Read one split from `<root>[/<config>]` and add `FILE_ORDER_COLUMNS`.

    The files are either in a directory named after the split or, as in datasets downloaded from a
    hub, named after it themselves: `train.jsonl` or `data/train-00000-of-00002.parquet`.

    Malformed records fail the read. Without `schema`, column names, order and types are inferred
    from the files. Jobs scan their source several times and only Parquet supports column pruning,
    so use `snapshot_folder` for large splits in other formats.
    """
    paths = find_split_paths(
        spark, root if config is None else f"{root}/{config}", split, file_format
    )
    if file_format == "arrow":
        return read_arrow(spark, paths, schema)
    read_schema = schema or formats.infer_schema(spark, paths, file_format)
    df = formats.make_reader(spark, file_format).load(paths, schema=read_schema)
    return formats.with_file_order(df, file_format)


def snapshot_dataset(
    df: DataFrame,
    destination: str,
    order_by: Sequence[str] = ("row_id",),
    *,
    refresh: bool = False,
) -> DataFrame:
    """Snapshot all splits of `df` to a working directory and return the snapshot.

    The snapshot isolates a job from source changes between runs. A complete snapshot is reused
    unless `refresh` is set; a partial one is never read and is rebuilt.

    The output is partitioned by config and split, and sorted by dataset. This lets one dataset's
    split be read on its own while avoiding the small files problem as the number of datasets grows.
    """
    spark = df.sparkSession
    if refresh or not is_published(spark, destination):
        publish_dataset(
            df, destination, [*SPLIT_KEY, *order_by], folder_by=["config", "split"]
        )
    return read_published(spark, destination)


def snapshot_folder(
    spark: SparkSession,
    snapshot_dir: str,
    root: str,
    split: str = DEFAULT_SPLIT,
    config: str | None = None,
    file_format: str = "parquet",
    schema: str | None = None,
) -> DataFrame:
    """Snapshot every split under `root` as Parquet and return the requested one.

    Each split keeps its own schema; `schema` applies only to the requested split. Complete
    snapshots are reused, even if the source no longer exists.
    """

    def snapshot_split(config_name: str | None, split_name: str) -> DataFrame:
        split_schema = schema if (config_name, split_name) == (config, split) else None
        source = (root, split_name, config_name, file_format, split_schema)
        folder = VersionedFolder(spark, snapshot_path(snapshot_dir, *source))
        return folder.read(folder.latest() or folder.commit(read_split(spark, *source)))

    requested_df = snapshot_split(config, split)
    for config_and_split in list_splits(
        spark, root, file_format, with_configs=config is not None
    ):
        snapshot_split(*config_and_split)
    return requested_df


def snapshot_path(snapshot_dir: str, *source: str | None) -> str:
    """Return a source's snapshot path in a directory shared by snapshots and checkpoints."""
    label = " ".join(part for part in (*source, "snapshot") if part)
    return f"{snapshot_dir}/{filesystem.make_folder_name(label, source)}"


def read_saved_split(
    spark: SparkSession,
    destination: str,
    split: str = DEFAULT_SPLIT,
    config: str = DEFAULT_CONFIG,
    dataset: str | None = None,
) -> DataFrame:
    """Read one split of a snapshot or release, scanning only the partition that contains it."""
    df = read_published(spark, destination, config=config, split=split)
    return require_split(df, split, config, dataset)


def describe_splits(df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Compute control totals per split of `dataset_rows`, to reconcile a copy with its source."""

    def sum_sizes(*sizes: Column) -> Column:
        return F.sum(sum(F.coalesce(size.cast("long"), F.lit(0)) for size in sizes))

    return df.groupBy(*SPLIT_KEY).agg(
        F.count("*").alias("n_rows"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        sum_sizes(*map(F.isnull, text_columns)).alias("null_cells"),
        sum_sizes(*map(F.length, text_columns)).alias("text_chars"),
        sum_sizes(F.length("payload")).alias("payload_bytes"),
        sum_sizes(F.array_size("messages")).alias("n_turns"),
        sum_sizes(F.array_size(F.map_keys("meta"))).alias("n_meta"),
    )

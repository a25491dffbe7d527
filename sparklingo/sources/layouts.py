"""Discover the splits in a dataset directory and the files that belong to each."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import SparkSession

from sparklingo.errors import MissingSplitError
from sparklingo.sources import filesystem

# File name patterns: format extension, compression codec and shard suffix.
_EXTENSION_PATTERNS = dict(
    parquet="parquet", jsonl="jsonl?", csv="csv", text="te?xt", arrow="arrow"
)
_CODEC_PATTERN = r"(?:\.(?:gz|bz2|zstd?|lz4|snappy|deflate))?"
_SHARD_PATTERN = "-[0-9]+(?:-of-[0-9]+(?:-[0-9a-f]+)?)?"
# Dataset metadata files, which must not be mistaken for splits.
_METADATA_FILES = (
    "dataset_dict.json",
    "dataset_info.json",
    "dataset_infos.json",
    "state.json",
)


def find_split_paths(
    spark: SparkSession, root: str, split: str, file_format: str
) -> list[str]:
    """Return the paths of the split with this exact name, glob-escaped for Spark's readers.

    Under `root` or `root/data`, a split is a directory `<split>/`, a file `<split>.<ext>` or shards
    `<split>-<number>[-of-<number>].<ext>`. Raises ValueError if more than one layout matches.
    """
    layouts = [
        paths
        for (name, *_), paths in _discover_layouts(spark, root, file_format)
        if name == split
    ]
    if not layouts:
        raise MissingSplitError(f"No split {split!r} at {root}.")
    if len(layouts) > 1:
        raise ValueError(
            f"Split {split!r} is both {layouts[0][0]} and {layouts[1][0]}."
        )
    return [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in layouts[0]]


def list_splits(
    spark: SparkSession, root: str, file_format: str, *, with_configs: bool
) -> Iterator[tuple[str | None, str]]:
    """Yield (config, split) for every split that has files in this format.

    With `with_configs`, each subdirectory of `root` is a config. Otherwise the config is None.
    """
    folders = [
        name for name, is_folder in _list_visible_entries(spark, root) if is_folder
    ]
    for config in folders if with_configs else [None]:
        folder = root if config is None else f"{root}/{config}"
        for (split, _, layout_type), paths in _discover_layouts(
            spark, folder, file_format
        ):
            if layout_type != "folder" or _has_data_files(spark, paths[0], file_format):
                yield config, split


def _discover_layouts(
    spark: SparkSession, root: str, file_format: str
) -> list[tuple[tuple, list[str]]]:
    """Return paths grouped by (split, parent directory, layout type)."""
    layouts = defaultdict(list)
    for folder in (root, f"{root}/data"):
        for name, is_folder in _list_visible_entries(spark, folder):
            if is_folder and (folder, name) != (root, "data"):
                layouts[name, folder, "folder"].append(f"{folder}/{name}")
            elif not is_folder and (match := _match_data_file(name, file_format)):
                layouts[match[1], folder, "shards" if match[2] else "file"].append(
                    f"{folder}/{name}"
                )
    return sorted(layouts.items())


def _match_data_file(name: str, file_format: str) -> re.Match | None:
    if file_format not in _EXTENSION_PATTERNS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {', '.join(_EXTENSION_PATTERNS)}."
        )
    return re.fullmatch(
        rf"(.+?)({_SHARD_PATTERN})?{_CODEC_PATTERN}\.{_EXTENSION_PATTERNS[file_format]}{_CODEC_PATTERN}",
        name,
    )


def _has_data_files(spark: SparkSession, folder: str, file_format: str) -> bool:
    return any(
        _match_data_file(name, file_format)
        for name, _ in _list_visible_entries(spark, folder)
    )


def _list_visible_entries(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    entries = filesystem.list_entries(spark, folder)
    return sorted(
        entry
        for entry in entries
        if not entry[0].startswith((".", "_", *_METADATA_FILES))
    )

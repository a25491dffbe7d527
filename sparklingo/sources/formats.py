"""File formats and the reader/writer options that round-trip string values exactly."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from sparklingo.functions.names import column
from sparklingo.sources.column_types import common_type, infer_literal_type

_PROVIDERS = {"parquet": "parquet", "jsonl": "json", "csv": "csv", "text": "text"}
FORMATS = tuple(_PROVIDERS)
# Sort keys that restore the original file order of rows read from a directory.
FILE_ORDER_COLUMNS = ("_file", "_block", "_record")

# Serialize timestamps with microsecond precision, which Spark's default formats drop.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
# RFC 4180 quoting. Spark's defaults escape with backslashes and trim surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "jsonl": {**TIMESTAMP_OPTIONS, "ignoreNullFields": False},
    "csv": {**TIMESTAMP_OPTIONS, **_CSV_OPTIONS, "lineSep": "\n"},
}


def _get_provider(file_format: str) -> str:
    if file_format not in _PROVIDERS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {', '.join(FORMATS)}."
        )
    return _PROVIDERS[file_format]


def validate_writable(df: DataFrame, file_format: str) -> None:
    """Raise ValueError if the format cannot round-trip every column type in `df`."""
    if _get_provider(file_format) == "csv":
        for name, dtype in df.dtypes:
            if "<" in dtype or dtype in ("binary", "variant"):
                raise ValueError(
                    f"CSV cannot hold the column {name!r}, which is of type {dtype}."
                )


def make_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a UTF-8 writer that fails if the output path exists.

    In CSV, nulls are written as unquoted empty fields and empty strings are quoted.
    """
    return df.write.format(_get_provider(file_format)).options(
        **_WRITE_OPTIONS.get(file_format, {})
    )


def make_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    """Create a reader for `make_writer` output that fails fast on malformed records."""
    options = {
        "mode": "FAILFAST",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    }
    if file_format == "csv":
        # Spark reads any field equal to nullValue as null, quoted or not. With a random
        # sentinel that appears in no file, only unquoted empty fields become null.
        options |= {**_CSV_OPTIONS, "multiLine": True, "nullValue": uuid.uuid4().hex}
        # Validate headers, or a file with a different column order would be silently misread.
        options["enforceSchema"] = False
    return spark.read.format(_get_provider(file_format)).options(**options)


def infer_schema(
    spark: SparkSession, paths: Sequence[str], file_format: str
) -> StructType:
    """Infer a schema that fits all values in the files and preserves their column order."""
    df = make_reader(spark, file_format).load(paths)
    if file_format == "csv" and df.columns:
        types_df = df.agg(
            *(common_type(infer_literal_type(column(name))) for name in df.columns)
        )
        typed_cols = (
            column(name).cast(dtype)
            for name, dtype in zip(df.columns, types_df.first())
        )
        return df.select(*typed_cols).schema
    if file_format == "jsonl":
        # Spark sorts JSON fields by name at every nesting level, so restore the source order.
        lines = with_file_order(spark.read.text(paths), "text")
        key_paths = _extract_key_paths(F.ltrim("value", F.lit("\ufeff")), df.schema)
        positions = lines.select(
            *FILE_ORDER_COLUMNS, F.posexplode(key_paths).alias("at", "path")
        )
        first_seen = (
            positions.groupBy("path")
            .agg(F.min(F.struct(*FILE_ORDER_COLUMNS, "at")))
            .collect()
        )
        return _reorder_struct_fields(
            df.schema, {tuple(path): pos for path, pos in first_seen}
        )
    return df.schema


def with_file_order(df: DataFrame, file_format: str = "parquet") -> DataFrame:
    """Add `FILE_ORDER_COLUMNS` to a DataFrame read directly from files."""
    metadata = df.metadataColumn("_metadata")
    # Only Parquet exposes a row index. Other formats use an ID that increases within each block.
    row_index = (
        metadata["row_index"]
        if file_format == "parquet"
        else F.monotonically_increasing_id()
    )
    order_cols = (metadata["file_path"], metadata["file_block_start"], row_index)
    return df.withColumns(dict(zip(FILE_ORDER_COLUMNS, order_cols)))


def _extract_key_paths(
    json_col: Column, dtype: DataType, prefix: tuple[str, ...] = ()
) -> Column:
    """Return the path of every key in a JSON string, preserving key order within each object."""
    if isinstance(dtype, ArrayType):
        items = F.from_json(json_col, "array<string>")
        paths = F.flatten(
            F.transform(
                items, lambda item: _extract_key_paths(item, dtype.elementType, prefix)
            )
        )
    else:
        direct_paths = F.transform(
            F.json_object_keys(json_col), lambda key: F.array(*map(F.lit, prefix), key)
        )
        members = F.from_json(json_col, "map<string,string>")
        nested_paths = (
            _extract_key_paths(
                members[field.name], field.dataType, (*prefix, field.name)
            )
            for field in dtype
            if "struct<" in field.dataType.simpleString()
        )
        paths = F.concat(direct_paths, *nested_paths)
    return F.coalesce(paths, F.array())


def _reorder_struct_fields(
    dtype: DataType, positions: Mapping[tuple, tuple], prefix: tuple = ()
) -> DataType:
    """Recursively sort struct fields using `positions`, which maps field paths to sort keys."""
    if isinstance(dtype, ArrayType):
        return ArrayType(_reorder_struct_fields(dtype.elementType, positions, prefix))
    if not isinstance(dtype, StructType):
        return dtype
    ordered = StructType()
    for field in sorted(
        dtype, key=lambda field: positions.get((*prefix, field.name), ())
    ):
        ordered.add(
            field.name,
            _reorder_struct_fields(field.dataType, positions, (*prefix, field.name)),
        )
    return ordered

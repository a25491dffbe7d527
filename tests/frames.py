"""Helpers for building small DataFrames and inspecting their rows and query plans."""

from __future__ import annotations

import io
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow, which avoids a Python round trip on every later action."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_text_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a sequential `id` column and a `text` column."""
    return make_df(spark, "id long, text string", enumerate(texts))


def values(df: DataFrame, column: str | Column, by: str = "id") -> list:
    """Collect `column` as a list, sorted by the `by` column."""
    return [
        row[1]
        for row in sorted(df.select(by, column).collect(), key=lambda row: row[0])
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    """Read the rows of a workspace table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_query_plan(df)))


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = [
        row["task"]
        for row in collect_rows(df.withColumn("task", F.spark_partition_id()))
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def write_arrow(path: Path, **columns: list) -> None:
    """Write columns to an Arrow IPC stream file in record batches of up to two rows."""
    table = pa.table(columns)
    path.parent.mkdir(parents=True, exist_ok=True)
    with pa.ipc.new_stream(path, table.schema) as writer:
        writer.write_table(table, max_chunksize=2)

"""Snapshots of uploaded JSON Lines and CSV files, with a separate schema for each split.

There may be millions of splits, so a table per split would not scale. Instead, one table holds
all records, sorted by split, and a second holds each split's column names and types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.operators.joins import skew_join
from sparklingo.operators.numbering import add_row_numbers
from sparklingo.session import materialize, scratch_tables
from sparklingo.sources import uploads
from sparklingo.sources.column_types import NESTED, common_type
from sparklingo.sources.publish import (
    is_published,
    publish_dataset,
    read_published,
    save_table,
)
from sparklingo.sources.splits import (
    DEFAULT_CONFIG,
    DEFAULT_SPLIT,
    SPLIT_KEY,
    read_saved_split,
)

_SOURCE_ORDER = ("file_name", "file_id", "record_no")


@dataclass(frozen=True)
class UploadSnapshot:
    """A snapshot under `root`, made up of the `records`, `quarantine` and `columns` releases."""

    spark: SparkSession
    root: str

    @classmethod
    def take(cls, files: DataFrame, root: str) -> UploadSnapshot:
        """Snapshot all splits of `files`, reusing a complete snapshot or rebuilding a partial one."""
        spark = files.sparkSession
        if not is_published(spark, f"{root}/columns"):
            with scratch_tables(spark):
                parsed = materialize(uploads.parse_schemaless(files), "records")
                uploads.quarantine(parsed, "record_no", f"{root}/quarantine")
                records = parsed.filter("valid").select(
                    *SPLIT_KEY, *_SOURCE_ORDER, "members"
                )
                order_by = [*SPLIT_KEY, *_SOURCE_ORDER]
                partition_cols = ["config", "split"]
                publish_dataset(
                    records, f"{root}/records", order_by, folder_by=partition_cols
                )
                save_table(
                    _describe_columns(read_published(spark, f"{root}/records")),
                    f"{root}/columns",
                )
        return cls(spark, root)

    def columns(self) -> DataFrame:
        """Return each split's columns, numbered by first appearance, with types and non-null counts."""
        return read_published(self.spark, f"{self.root}/columns")

    def read_split(
        self, dataset: str, split: str = DEFAULT_SPLIT, config: str = DEFAULT_CONFIG
    ) -> DataFrame:
        """Read one split in source order with its inferred schema. Nested columns are variants."""
        records = read_saved_split(
            self.spark, f"{self.root}/records", split, config, dataset
        )
        filters = dict(zip(SPLIT_KEY, (dataset, config, split)))
        columns = read_published(self.spark, f"{self.root}/columns", **filters).orderBy(
            "column_no"
        )

        def extract_column(name: str, dtype: str) -> Column:
            text = F.get(F.filter("members", lambda member: member["name"] == name), 0)[
                "text"
            ]
            return (F.parse_json(text) if dtype == NESTED else text.cast(dtype)).alias(
                name
            )

        typed_cols = [
            extract_column(row.column_name, row.column_type)
            for row in columns.collect()
        ]
        return records.orderBy(*_SOURCE_ORDER).select(*typed_cols)


def _describe_columns(records: DataFrame) -> DataFrame:
    members = records.select("*", F.posexplode("members").alias("at", "member"))
    columns = members.groupBy(
        *SPLIT_KEY, F.col("member.name").alias("column_name")
    ).agg(
        F.min(F.struct(*_SOURCE_ORDER, "at")).alias("first"),
        common_type(F.col("member.kind")).alias("column_type"),
        F.count("member.kind").alias("n_values"),
    )
    row_counts = records.groupBy(*SPLIT_KEY).agg(F.count("*").alias("n_rows"))
    column_stats = materialize(skew_join(columns, row_counts, SPLIT_KEY), "columns")
    order_by = [F.col("first")[name] for name in (*_SOURCE_ORDER, "at")]
    column_no = F.col("position").cast("int").alias("column_no")
    return add_row_numbers(column_stats, order_by, SPLIT_KEY).select(
        *SPLIT_KEY, "column_name", column_no, "column_type", "n_rows", "n_values"
    )

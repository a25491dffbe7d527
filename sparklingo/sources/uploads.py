"""Parse records from uploaded files whose full text is stored in a `content` column.

Spark's file readers coerce mismatched types and cannot report the file and line of a bad record.
These parsers keep every record with its number, `raw` text and a `valid` flag, so invalid records
can be quarantined. Records are repartitioned before decoding so large files are processed in
parallel. `fields` declares the schema as a mapping from field name to "bigint" or "string".
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.operators.numbering import add_row_numbers
from sparklingo.session import repartition_evenly
from sparklingo.sources.column_types import infer_literal_type
from sparklingo.sources.json_objects import with_members
from sparklingo.sources.publish import save_table

UPLOAD_FIELDS = {"id": "bigint", "problem": "string", "solution": "string"}

# RFC 4180. Possessive quantifiers prevent a stack overflow on long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD_PATTERN = rf"(?!\r?\n|\z){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"


def filter_by_extension(files: DataFrame, extension: str) -> DataFrame:
    """Return the files whose name ends with `extension`."""
    return files.filter(F.col("file_name").endswith(extension))


def parse_text(files: DataFrame) -> DataFrame:
    """Return one row per line, with `line_no` and `text`. Lines end at LF, CRLF or a lone CR."""
    lines = F.regexp_extract_all(
        _content_without_bom(), F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n|\r|\n|\z)")
    )
    return _explode_records(files, lines, "line_no").withColumnRenamed("raw", "text")


def parse_jsonl(files: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse JSON Lines files into one row per line, with `line_no` and the declared fields.

    Lines containing only spaces and tabs are skipped. A line is valid if it is exactly one strict
    JSON object whose declared fields are missing, null or of the declared type. Other fields are
    ignored.
    """
    _validate_field_types(fields)
    checks, values = [F.isnotnull("members")], {}
    for name, dtype in fields.items():
        member = F.get(
            "members", (F.array_position("members.name", name) - 1).cast("int")
        )
        checks.append(member["kind"].isNull() | (member["kind"] == dtype))
        values[name] = member["text"].try_cast(dtype)
    return _with_validated_fields(
        _parse_json_lines(files, "line_no"), checks, values
    ).drop("members")


def parse_csv(files: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse CSV files into one row per data record, with `record_no` and the declared fields.

    Column order may differ between files. A record is valid if it has as many fields as its
    file's header and its integers are well formed. Missing and empty fields are null.
    """
    _validate_field_types(fields)
    checks = [F.size("_fields") == F.size("_header")]
    values = {}
    for name, dtype in fields.items():
        index = F.array_position("_header", name).cast("int") - 1
        text = F.nullif(F.get("_fields", index), F.lit(""))
        values[name] = text.try_cast(dtype)
        if dtype == "bigint":
            checks.append(
                text.isNull() | (text.rlike(r"\A-?[0-9]+\z") & values[name].isNotNull())
            )
    return _with_validated_fields(_parse_csv_records(files), checks, values).drop(
        "_header", "_fields"
    )


def parse_schemaless(files: DataFrame) -> DataFrame:
    """Parse JSON Lines and CSV files without a schema into `record_no` and `members`.

    See `with_members`. CSV field types are inferred from their text, and empty fields are null.
    Blank lines are skipped, except for whitespace-only values in single-column CSV files.
    """

    def to_member(name: Column, field: Column) -> Column:
        text = F.when(field != "", field)
        return F.struct(
            name.alias("name"),
            infer_literal_type(text).alias("kind"),
            text.alias("text"),
        )

    field_count_matches = F.size("_fields") == F.size("_header")
    members = F.when(field_count_matches, F.zip_with("_header", "_fields", to_member))
    csv_df = _parse_csv_records(filter_by_extension(files, ".csv")).withColumn(
        "members", members
    )
    csv_df = csv_df.filter((F.size("_header") == 1) | F.col("raw").rlike(r"[^ \t]"))
    jsonl_df = _parse_json_lines(filter_by_extension(files, ".jsonl"), "record_no")
    records = jsonl_df.unionByName(csv_df.drop("_header", "_fields"))
    return records.withColumn("valid", F.isnotnull("members"))


def quarantine(records: DataFrame, record_no_col: str, destination: str) -> DataFrame:
    """Write invalid records to `destination` with their source file, record number and raw text."""
    invalid_df = records.filter(~F.col("valid"))
    columns = (
        "file_id",
        "dataset",
        "config",
        "split",
        "file_name",
        record_no_col,
        "raw",
    )
    return save_table(invalid_df.select(*columns), destination)


def with_positions(records: DataFrame, record_no_col: str) -> DataFrame:
    """Add `position` among each dataset's valid records, ordered by file name and record number."""
    numbered = add_row_numbers(
        records, ["file_name", record_no_col, "file_id"], within=["dataset", "valid"]
    )
    return numbered.withColumn("position", F.when(F.col("valid"), F.col("position")))


def _validate_field_types(fields: Mapping[str, str]) -> None:
    unsupported = set(fields.values()) - {"bigint", "string"}
    if unsupported:
        raise ValueError(
            f"Uploaded fields are bigint or string, not {sorted(unsupported)}."
        )


def _content_without_bom() -> Column:
    """Return `content` without its byte order mark, treating null as an empty string."""
    content = F.coalesce("content", F.lit(""))
    return F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
        content
    )


def _explode_records(
    files: DataFrame, records: Column, record_no_col: str
) -> DataFrame:
    metadata_cols = [name for name in files.columns if name != "content"]
    exploded_df = files.select(
        *metadata_cols, F.posexplode(records).alias(record_no_col, "raw")
    )
    return exploded_df.withColumn(record_no_col, F.col(record_no_col).cast("long") + 1)


def _parse_json_lines(files: DataFrame, record_no_col: str) -> DataFrame:
    lines = _explode_records(
        files, F.split(_content_without_bom(), r"\r?\n"), record_no_col
    )
    return with_members(
        repartition_evenly(
            lines.filter(F.col("raw").rlike(r"[^ \t]")), "file_id", record_no_col
        )
    )


def _parse_csv_records(files: DataFrame) -> DataFrame:
    """Return one row per data record, with its `_fields` and its file's `_header` as arrays."""
    files = files.withColumn(
        "content",
        F.regexp_extract_all(_content_without_bom(), F.lit(_CSV_RECORD_PATTERN), 0),
    )
    files_with_header = files.withColumn(
        "_header", _split_csv_fields(F.get("content", 0))
    )
    records = _explode_records(
        files_with_header, F.slice("content", 2, F.size("content")), "record_no"
    )
    records = repartition_evenly(records, "file_id", "record_no")
    return records.withColumn("_fields", _split_csv_fields(F.col("raw")))


def _split_csv_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        return F.when(is_quoted, unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return F.transform(fields, unquote)


def _with_validated_fields(
    records: DataFrame, checks: list[Column], values: dict[str, Column]
) -> DataFrame:
    records = records.withColumn("valid", reduce(and_, checks))
    return records.withColumns(
        {name: F.when(F.col("valid"), value) for name, value in values.items()}
    )

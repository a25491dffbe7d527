"""Tests for split reads, snapshots, publishing and upserts."""

import json
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparklingo import (
    MissingSplitError,
    publish_dataset,
    read_published,
    read_split,
    require_split,
    snapshot_dataset,
)
from sparklingo.queries import files
from sparklingo.sources import filesystem
from sparklingo.sources.formats import FILE_ORDER_COLUMNS
from sparklingo.sources.keyed import KeyedTable
from sparklingo.sources.layouts import list_splits
from sparklingo.sources.publish import save_table
from sparklingo.sources.splits import (
    SPLIT_FORMATS,
    SPLIT_KEY,
    read_saved_split,
    snapshot_folder,
)
from sparklingo.sources.tables import read_table, table_path
from sparklingo.sources.versions import VersionedFolder
from tests.frames import (
    make_df,
    get_query_plan,
    collect_rows,
    count_shuffles,
    read_stored_rows,
    make_text_df,
    values,
    write_arrow,
)
from tests.plain import EDGE_CASE_TEXTS


def with_write_failure(df):
    """Return `df` with a `text` column that raises on evaluation, so writes fail."""
    return df.withColumn(
        "text", F.raise_error(F.lit("The source is gone.")).cast("string")
    )


def write_texts(path: Path, file_format: str, texts: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    if file_format == "parquet":
        pq.write_table(pa.table({"text": texts}), path, row_group_size=50)
    elif file_format == "arrow":
        write_arrow(path, text=texts)
    else:
        lines = {
            "csv": ["text", *texts],
            "jsonl": [json.dumps({"text": text}) for text in texts],
        }
        path.write_text("\n".join(lines.get(file_format, texts)))


@pytest.mark.parametrize("file_format", SPLIT_FORMATS)
def test_read_split_preserves_file_order(spark, tmp_path, configure, file_format):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    texts = [f"line {index}" for index in range(500)]
    for name, part in {"b": texts[30:], "a": texts[:30]}.items():
        write_texts(
            tmp_path / "main" / "test" / f"{name}.{file_format}", file_format, part
        )
    df = read_split(spark, str(tmp_path), "test", "main", file_format)
    assert [row[0] for row in df.orderBy(*FILE_ORDER_COLUMNS).collect()] == texts


@pytest.mark.parametrize(
    "layout", ["{}.parquet", "data/{}-00000-of-00001.parquet", "data/{}/a"]
)
def test_read_split_matches_files_by_split_name(spark, tmp_path, layout):
    for split in (
        "train",
        "train_small",
        "train-hard",
        "train.hard",
        "train-2k",
        "test",
        "tr*",
    ):
        write_texts(tmp_path / layout.format(split), "parquet", [split])
    assert [row.text for row in read_split(spark, str(tmp_path)).collect()] == ["train"]
    assert [row.text for row in read_split(spark, str(tmp_path), "tr*").collect()] == [
        "tr*"
    ]


def test_read_split_rejects_ambiguous_layout(spark, tmp_path):
    for name in ("train.parquet", "data/train-00000-of-00001.parquet"):
        write_texts(tmp_path / name, "parquet", ["text"])
    with pytest.raises(ValueError, match="is both"):
        read_split(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        ("csv", "z,n,code,ok,a\nx,1,007,,2\n,,8,true,0.5"),
        (
            "jsonl",
            '{"z":"x","n":1,"code":"007","ok":null,"a":2}\n{"a":0.5,"ok":true,"code":"8"}',
        ),
    ],
)
def test_read_split_infers_types_and_preserves_column_order(
    spark, tmp_path, file_format, content
):
    (tmp_path / f"train.{file_format}").write_text(content)
    df = read_split(spark, str(tmp_path), file_format=file_format).drop(
        *FILE_ORDER_COLUMNS
    )
    assert (
        df.schema.simpleString()
        == "struct<z:string,n:bigint,code:string,ok:boolean,a:double>"
    )
    assert df.collect() == [("x", 1, "007", None, 2), (None, None, "8", True, 0.5)]


def test_read_split_preserves_nested_json_field_order(spark, tmp_path):
    # Synthetic chat message.
    message = {"role": "user", "content": "hello"}
    records = [
        {"turns": None},
        {"turns": [None, message], "a.b": {"z": [[{"y": 1, "x": 2}]], "m": 3}},
    ]
    (tmp_path / "train.jsonl").write_text("\n".join(map(json.dumps, records)))
    df = read_split(spark, str(tmp_path), file_format="jsonl").drop(*FILE_ORDER_COLUMNS)
    assert df.toJSON().collect() == [
        "{}",
        json.dumps(records[1], separators=(",", ":")),
    ]


def test_snapshot_folder_includes_all_splits(spark, tmp_path):
    def read_texts(split, config):
        df = snapshot_folder(
            spark, f"{tmp_path}/copy", f"{tmp_path}/source", split, config
        )
        return [row.text for row in df.collect()]

    names = ["main/train.parquet", "main/test/a.parquet", "other/data/train-0.parquet"]
    for content in ("first", "edited"):
        for name in names:
            write_texts(tmp_path / "source" / name, "parquet", [content])
        assert read_texts("train", "main") == ["first"]
    assert read_texts("test", "main") == read_texts("train", "other") == ["first"]


def test_list_splits_ignores_metadata_files(spark, tmp_path):
    for name in ("train.jsonl", "test.json.gz", "dataset_info.json", "README.md"):
        (tmp_path / name).touch()
    splits = list_splits(spark, str(tmp_path), "jsonl", with_configs=False)
    assert list(splits) == [(None, "test"), (None, "train")]


def test_arrow_reader_preserves_nested_values_and_skips_cache_files(spark, tmp_path):
    # Synthetic chat message.
    columns = {"n": [1, None, 3], "chat": [[{"role": "user"}, None], [], None]}
    write_arrow(tmp_path / "train" / "data-00000-of-00001.arrow", **columns)
    write_arrow(tmp_path / "train" / "cache-1f.arrow", other=[0])
    df = read_split(spark, str(tmp_path), file_format="arrow").drop(*FILE_ORDER_COLUMNS)
    assert df.toArrow().to_pydict() == columns

    # Simulate a corrupt file.
    (tmp_path / "train" / "damaged.arrow").write_bytes(b"not Arrow")
    with pytest.raises(PySparkException, match="Cannot read .*damaged.arrow"):
        read_split(spark, str(tmp_path), file_format="arrow", schema="n long").collect()


def test_missing_split_raises(spark, tmp_path, sample_dir):
    with pytest.raises(MissingSplitError):
        read_split(spark, str(tmp_path), "train")
    with pytest.raises(MissingSplitError, match="TRAIN"):
        require_split(read_table(spark, sample_dir, "dataset_rows"), "TRAIN")


def test_shards_respect_row_limit_and_sort_by_file_name(spark, tmp_path):
    df = spark.range(1000).withColumn("rank", -F.col("id")).repartition(7)
    release_path = publish_dataset(
        df, str(tmp_path), ["rank"], drop=["rank"], rows_per_shard=64
    )
    shards = [
        pq.read_table(path) for path in sorted(Path(release_path).glob("*.parquet"))
    ]
    assert max(map(len, shards)) <= 64
    assert pa.concat_tables(shards).to_pydict() == {"id": list(range(999, -1, -1))}


def test_published_positions_match_sort_order(spark, data_dir):
    sort_key = [*SPLIT_KEY, "row_id"]
    expected = sorted(
        [row[name] for name in sort_key]
        for row in read_stored_rows(data_dir, "dataset_rows")
    )
    actual = files.publish_ordered_shards(spark, data_dir).orderBy("position").collect()
    assert [[row[name] for name in sort_key] for row in actual] == expected
    assert [row.position for row in actual] == list(range(len(expected)))
    shard_numbers = [row.shard_no for row in actual]
    assert shard_numbers == sorted(shard_numbers)
    assert set(shard_numbers) == set(range(shard_numbers[-1] + 1)) != {0}


def test_publish_replaces_release_atomically(spark, tmp_path):
    def read_with_all_readers():
        recursive_reader = spark.read.option("recursiveFileLookup", True)
        tables = [
            spark.read.parquet(f"{tmp_path}/data").toArrow(),
            recursive_reader.parquet(destination).toArrow(),
            pq.read_table(destination),
            pa.table(duckdb.read_parquet(f"{tmp_path}/data/**/*.parquet")),
        ]
        [texts] = {tuple(sorted(table["text"].to_pylist())) for table in tables}
        return texts

    destination = str(tmp_path)
    publish_dataset(make_text_df(spark, ["old", "older"]), destination, ["id"])
    with pytest.raises(PySparkException):
        publish_dataset(with_write_failure(spark.range(3)), destination, ["id"])
    assert read_with_all_readers() == ("old", "older")
    publish_dataset(make_text_df(spark, ["new"]), destination, ["id"])
    assert read_with_all_readers() == ("new",)
    assert values(read_published(spark, destination), "text") == ["new"]


def test_publish_preserves_unmanaged_files(spark, tmp_path):
    publish_dataset(make_text_df(spark, ["old"]), str(tmp_path), ["id"])
    unmanaged_paths = [tmp_path / "notes.txt", tmp_path / "data" / "notes.txt"]
    for path in unmanaged_paths:
        path.write_text("not ours")
    publish_dataset(make_text_df(spark, ["new"]), str(tmp_path), ["id"])
    assert [path.read_text() for path in unmanaged_paths] == ["not ours"] * 2


def test_publish_refuses_to_overwrite_unmanaged_folder(spark, tmp_path):
    write_texts(tmp_path / "data" / "train.parquet", "parquet", ["not ours"])
    with pytest.raises(FileExistsError):
        publish_dataset(make_text_df(spark, ["new"]), str(tmp_path), ["id"])
    assert [path.name for path in tmp_path.rglob("*")] == ["data", "train.parquet"]


def test_versioned_folder_sees_commits_from_other_writers(spark, tmp_path):
    reader = VersionedFolder(spark, str(tmp_path))
    writer = VersionedFolder(spark, str(tmp_path))
    assert reader.latest() is None
    for _ in range(2):
        version = writer.commit(spark.range(1))
        assert reader.latest() == version


def test_write_file_does_not_overwrite_existing_marker(spark, tmp_path):
    filesystem.write_file(spark, str(tmp_path / "marker"), b"first")
    with pytest.raises(FileExistsError):
        filesystem.write_file(spark, str(tmp_path / "marker"), b"second")
    assert filesystem.read_file(spark, str(tmp_path / "marker")) == b"first"


def test_read_table_repartitions_only_tables_with_few_files(
    spark, sample_dir, tmp_path
):
    documents_df = read_table(spark, sample_dir, "documents", spread=True)
    assert count_shuffles(documents_df) == 1
    documents_df.write.parquet(table_path(str(tmp_path), "documents"))
    assert (
        count_shuffles(read_table(spark, str(tmp_path), "documents", spread=True)) == 0
    )


@pytest.mark.parametrize("file_format", ["csv", "jsonl"])
@pytest.mark.parametrize("columns", [["id", "text"], ["text", "id"]])
def test_text_formats_round_trip_strings(spark, tmp_path, file_format, columns):
    texts = [*EDGE_CASE_TEXTS, "text", "\r\n", "\n", "x" * 3_000_000]
    # Write one file per value, since a parser may infer the line separator from the first newline.
    df = make_text_df(spark, texts).repartitionByRange(len(texts), "id").select(columns)
    assert values(save_table(df, str(tmp_path), file_format), "text") == texts


@pytest.mark.parametrize("file_format", ["csv", "jsonl"])
def test_text_formats_round_trip_non_string_types(spark, tmp_path, file_format):
    timestamp = datetime(2026, 3, 29, 1, 59, 59, 999_999)
    schema = "at timestamp, local timestamp_ntz, score decimal(10,2), verified boolean"
    rows = [(timestamp.replace(tzinfo=UTC), timestamp, Decimal("-0.10"), False), ()]
    df = make_df(spark, schema, rows).coalesce(1)
    assert collect_rows(save_table(df, str(tmp_path), file_format)) == collect_rows(df)


def test_read_split_rejects_mismatched_csv_headers(spark, tmp_path):
    (tmp_path / "train-0.csv").write_text("problem,solution\np,s\n")
    (tmp_path / "train-1.csv").write_text("solution,problem\ns,p\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_split(spark, str(tmp_path), file_format="csv").collect()


def test_snapshot_preserves_values_and_prunes_partitions_by_split(
    spark, odd_dir, tmp_path
):
    source_df = read_table(spark, odd_dir, "dataset_rows")
    snapshot_df = snapshot_dataset(source_df, str(tmp_path))
    assert snapshot_df.schema == source_df.schema
    assert collect_rows(snapshot_df.orderBy("row_id")) == collect_rows(
        source_df.orderBy("row_id")
    )
    for split in ("train", "Train", ""):
        split_df = read_saved_split(spark, str(tmp_path), split)
        assert "PartitionFilters: [isnotnull(shard_group" in get_query_plan(split_df)
        assert split_df.count() == require_split(source_df, split).count()


def test_each_snapshot_partition_contains_one_sorted_split(spark, odd_dir, tmp_path):
    snapshot_dataset(read_table(spark, odd_dir, "dataset_rows"), str(tmp_path))
    partition_dirs = list(tmp_path.glob("data/shard_group=*"))
    assert len(partition_dirs) == 4
    for partition_dir in partition_dirs:
        table = pa.concat_tables(
            map(pq.read_table, sorted(partition_dir.glob("*.parquet")))
        )
        keys = [
            [row[name] for name in (*SPLIT_KEY, "row_id")] for row in table.to_pylist()
        ]
        assert keys == sorted(keys)
        assert len({tuple(key[1:3]) for key in keys}) == 1


def test_snapshot_is_reused_when_complete_and_rebuilt_after_failure(spark, tmp_path):
    def make_source_df(text):
        schema = "dataset string, config string, split string, row_id long, text string"
        return make_df(spark, schema, [("d", "default", "train", 1, text)]).repartition(
            2
        )

    with pytest.raises(PySparkException):
        snapshot_dataset(with_write_failure(make_source_df("lost")), str(tmp_path))
    assert (
        snapshot_dataset(make_source_df("first"), str(tmp_path)).first().text == "first"
    )
    assert (
        snapshot_dataset(make_source_df("edited"), str(tmp_path)).first().text
        == "first"
    )
    assert (
        snapshot_dataset(make_source_df("edited"), str(tmp_path), refresh=True)
        .first()
        .text
        == "edited"
    )


def test_upserts_follow_precedence_and_ignore_replays(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["time"], fold_after=3)
    batches = [
        (0, [(1, 5, "first"), (2, 5, "kept")]),
        (1, [(1, 6, "newer"), (2, 4, "too old")]),
        (1, [(1, 9, "replayed")]),
        (2, [(3, 1, "added")]),
        (3, [(3, 1, None)]),
        (4, []),
    ]
    for batch_id, rows in batches:
        table.upsert(make_df(spark, "id long, time long, text string", rows), batch_id)
    assert values(table.read(), "text") == ["newer", "kept", None]


def test_small_upserts_are_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], fold_after=2)
    for batch_id in range(1, 12):
        table.upsert(
            make_df(spark, "id long, n long", [(0, batch_id), (batch_id, batch_id)]),
            batch_id,
        )
        assert (
            len({Path(file).parent for file in table.read().inputFiles()})
            == batch_id.bit_count()
        )
    assert values(table.read(), "n") == [11, *range(1, 12)]

"""Tests that Arrow stream files are read losslessly, one batch at a time."""

import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from sparklingo.plans.waves import ChunkedSource
from sparklingo.session import BATCH_BYTES, ARROW_BATCH_CONF
from sparklingo.sources import arrow_files
from sparklingo.sources.arrow_files import read_arrow
from sparklingo.sources.formats import FILE_ORDER_COLUMNS
from tests.frames import write_arrow

CONTINUATION_MARKER = b"\xff" * 4


def test_streams_from_hadoop_filesystem_without_loading_whole_file(
    spark, tmp_path, configure
):
    limit_keys = (
        "spark.sql.sources.binaryFile.maxLength",
        "spark.sql.files.maxPartitionBytes",
    )
    configure(
        dict.fromkeys(limit_keys, 1000)
        | {"fs.viewfs.mounttable.shards.link./in": str(tmp_path)}
    )
    cells = [f"line {index}" for index in range(200)]
    write_arrow(tmp_path / "a.arrow", text=cells)
    assert read_arrow(spark, "viewfs://shards/in").orderBy(
        *FILE_ORDER_COLUMNS
    ).collect() == [
        (cell, "viewfs://shards/in/a.arrow", 0, index)
        for index, cell in enumerate(cells)
    ]


def test_yields_rows_before_file_is_fully_read(tmp_path):
    write_arrow(tmp_path / "a.arrow", n=list(range(200)))
    data = (tmp_path / "a.arrow").read_bytes()
    input_batches = (
        pa.record_batch(
            {
                "file_path": ["a"],
                "file_size": [len(data)],
                "piece": [piece + CONTINUATION_MARKER],
            }
        )
        for piece in data.split(CONTINUATION_MARKER)
    )
    output_batches = arrow_files._read_batches(
        *next(arrow_files._iter_files(input_batches)), pa.schema({"n": pa.int64()})
    )
    assert next(output_batches)["n"].to_pylist() == [0, 1]
    assert len(list(input_batches)) >= 99


@pytest.mark.parametrize("skip_unreadable", [False, True])
def test_preserves_cells_containing_delimiter_bytes(
    spark, tmp_path, configure, skip_unreadable
):
    configure({"spark.sql.files.minPartitionNum": 1})
    rng, expected = random.Random(0), []
    for name in ("a b.arrow", "a%20b.arrow", "a+é.arrow"):
        cells = [
            bytes(rng.choices(b"\xff\xff\xff\r\n\0", k=size)) for size in range(700)
        ]
        cells += [None, b"", b"", CONTINUATION_MARKER * 2]
        write_arrow(path := tmp_path / name, cell=cells)
        # The 8-byte end-of-stream marker is optional; without it, the last cell ends the file.
        path.write_bytes(path.read_bytes()[:-8])
        expected += [
            (cell, f"file:{path}", 0, index) for index, cell in enumerate(cells)
        ]
    df = read_arrow(spark, str(tmp_path), skip_unreadable=skip_unreadable)
    assert df.orderBy(*FILE_ORDER_COLUMNS).collect() == expected


def test_truncated_file_yields_no_rows(spark, tmp_path):
    write_arrow(tmp_path / "sound.arrow", n=[-1])
    write_arrow(truncated_path := tmp_path / "torn.arrow", n=list(range(100)))
    # Simulate corruption by truncating the file.
    truncated_path.write_bytes(truncated_path.read_bytes()[:-20])
    df = read_arrow(spark, str(tmp_path), "n long", skip_unreadable=True)
    assert [row.n for row in df.collect()] == [-1]
    with pytest.raises(PySparkException, match="Cannot read .*torn.arrow"):
        read_arrow(spark, str(tmp_path), "n long").collect()


def test_source_count_limits_batch_size_regardless_of_session_config(spark, configure):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 2 * BATCH_BYTES:
                raise ValueError(f"A batch has {batch.nbytes} bytes.")
            yield batch

    configure(dict.fromkeys(ARROW_BATCH_CONF))
    df = spark.range(200, numPartitions=1).selectExpr(
        "id", "repeat('x', 10000) AS text"
    )
    source = ChunkedSource(
        df.mapInArrow(check_batch_sizes, df.schema), [], ["id"], [], 20
    )
    assert source.n_rows == 200
    assert source.version.startswith("200:")
    assert "text" in source.rows().columns

"""Reader for Arrow IPC stream files, the on-disk format of the `datasets` library.

Spark has no reader for this format, and its `binaryFile` source loads each file fully into memory.
Instead, the text source splits a file, on any file system, at the continuation marker that starts
every record batch. Each task reassembles the fragments as it decodes them, so memory use scales
with batch size rather than file size.
"""

from __future__ import annotations

import io
import shutil
import tempfile
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from sparklingo.session import (
    BATCH_BYTES,
    ARROW_BATCH_CONF,
    default_settings,
    prepare_workers,
)
from sparklingo.sources.formats import FILE_ORDER_COLUMNS

# These bytes can also occur inside a batch, which is harmless: it only produces more fragments.
_CONTINUATION_MARKER = b"\xff\xff\xff\xff"
_BLOCK_READ_OPTIONS = {
    "lineSep": _CONTINUATION_MARKER.decode("ISO-8859-1"),
    "encoding": "ISO-8859-1",
    # This codec is a no-op, but it stops Spark from splitting a file across tasks.
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".arrow",
    # The same setting, as named in the shaded Hadoop client bundled with Spark.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".arrow",
}
_READ_ERRORS = (pa.ArrowException, OSError, KeyError)


def read_arrow(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    *,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read the `.arrow` files at the given paths or globs, appending `FILE_ORDER_COLUMNS`.

    If `schema` is omitted, it is inferred from one of the files. A file that is corrupt or missing
    a column fails the read, or is skipped entirely if `skip_unreadable` is set.
    """
    prepare_workers(spark)
    raw_df = _read_data_files(spark, path, format="text", **_BLOCK_READ_OPTIONS)
    # Partial files would look corrupt and could be skipped silently, so fail instead.
    split_error = F.raise_error("An Arrow file was split between tasks.")
    fragment = F.concat(F.col("value").cast("binary"), F.lit(_CONTINUATION_MARKER))
    fragment = (
        F.when(F.col("_metadata.file_block_start") > 0, split_error)
        .otherwise(fragment)
        .alias("piece")
    )
    fragments_df = raw_df.select("_metadata.file_path", "_metadata.file_size", fragment)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    schema = schema or _infer_schema_from_one_file(fragments_df, path)
    arrow_schema = to_arrow_schema(schema)
    read_batches = _read_batches_if_valid if skip_unreadable else _read_batches

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, content in _iter_files(batches):
            try:
                yield from read_batches(name, content, arrow_schema)
            except _READ_ERRORS as error:
                raise OSError(f"Cannot read {name}: {error}") from error

    order_schema = StructType.fromDDL(
        "{} string, {} long, {} long".format(*FILE_ORDER_COLUMNS)
    )
    return fragments_df.mapInArrow(decode, StructType([*schema, *order_schema]))


def _read_data_files(
    spark: SparkSession, path: str | list[str], **options: str
) -> DataFrame:
    df = spark.read.load(path, pathGlobFilter="*.arrow", **options)
    # Exclude the cache files that the `datasets` library writes next to the data.
    return df.where(~F.col("_metadata.file_name").startswith("cache-"))


class _BlockReader(io.BufferedIOBase):
    """File-like reader over byte blocks. Stops at `size` to drop the trailing marker."""

    def __init__(self, blocks: Iterator[bytes | pa.Buffer], size: int):
        self._blocks = blocks
        self._block = b""
        self._left = size

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        parts = []
        stop = 0 if size < 0 else max(self._left - size, 0)
        while self._left > stop and (
            block := self._block or memoryview(next(self._blocks, b""))
        ):
            parts.append(block[: self._left - stop])
            self._block = block[len(parts[-1]) :]
            self._left -= len(parts[-1])
        return b"".join(parts)


def _iter_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, _BlockReader]]:
    """Yield (path, reader) per file in a partition. Each reader is valid until the next yield."""
    for (uri, size), blocks in groupby(_blocks(batches), itemgetter(0, 1)):
        yield unquote(uri), _BlockReader(map(itemgetter(2), blocks), size)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.Buffer]]:
    """Yield (URI, file size, concatenated fragments) for each file in each batch."""
    for batch in batches:
        uris, sizes, fragments = batch.columns
        offsets = [0, *pc.run_end_encode(uris).run_ends.to_pylist()]
        fragments_by_file = pa.ListArray.from_arrays(offsets, fragments)
        for start, block in zip(
            offsets, pc.binary_join(fragments_by_file, pa.scalar(b"", fragments.type))
        ):
            yield uris[start].as_py(), sizes[start].as_py(), block.as_buffer()


def _read_batches(
    name: str, content: io.IOBase, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    stream, n_read = pa.ipc.open_stream(content), 0
    # Validate the schema even if the file has no rows.
    pa.Table.from_batches([], stream.schema).select(schema.names).cast(schema)
    for batch in stream:
        table = pa.Table.from_batches([batch]).select(schema.names).cast(schema)
        row_numbers = np.arange(n_read, n_read + len(table))
        order_columns = (
            pa.repeat(name, len(table)),
            pa.repeat(0, len(table)),
            row_numbers,
        )
        table = pa.table(
            [*table.columns, *order_columns], names=[*schema.names, *FILE_ORDER_COLUMNS]
        )
        yield from table.to_batches(
            len(table) * BATCH_BYTES // max(table.nbytes, 1) + 1
        )
        n_read += len(table)


def _read_batches_if_valid(
    name: str, content: io.IOBase, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield a file's batches only if the whole file is readable.

    Corruption can be at the very end, so the file is spooled to local disk and validated first.
    """
    with tempfile.TemporaryFile() as local_copy:
        shutil.copyfileobj(content, local_copy)
        size = local_copy.tell()

        def read_local_copy() -> Iterator[pa.RecordBatch]:
            local_copy.seek(0)
            return _read_batches(
                name,
                _BlockReader(iter(lambda: local_copy.read(BATCH_BYTES), b""), size),
                schema,
            )

        try:
            for _ in read_local_copy():
                pass
        except _READ_ERRORS:
            return
        yield from read_local_copy()


def _infer_schema_from_one_file(
    fragments_df: DataFrame, path: str | list[str]
) -> StructType:
    def extract_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, content in _iter_files(batches):
            schema = pa.ipc.open_stream(content).schema
            yield pa.record_batch({"schema": [schema.serialize().to_pybytes()]})

    spark = fragments_df.sparkSession
    files_df = _read_data_files(spark, path, format="binaryFile")
    first_path = files_df.agg(F.min_by("_metadata.file_path", "path")).first()[0]
    if first_path is None:
        raise FileNotFoundError(f"There is no Arrow file in {path}.")
    first_file_df = fragments_df.where(F.col("file_path") == first_path)
    with default_settings(spark, ARROW_BATCH_CONF):
        schema_bytes = first_file_df.mapInArrow(
            extract_schemas, "schema binary"
        ).collect()[0][0]
    return from_arrow_schema(
        pa.ipc.read_schema(pa.py_buffer(schema_bytes)), prefer_timestamp_ntz=True
    )

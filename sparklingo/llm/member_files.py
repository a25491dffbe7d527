"""Read and write multi-member gzip files, with random access to members by offset and length.

Tasks access the files through PyArrow filesystems: shared mounts, HDFS and common object stores.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple, TypeVar

from pyarrow import NativeFile, fs

Label = TypeVar("Label")
# Level 4 compresses web pages nearly as well as the default level, in half the time.
_COMPRESSION_LEVEL = 4
_MEMBERS_PER_FILE = 50_000


class MemberLocation(NamedTuple):
    """The file name and byte range of a gzip member."""

    file: str
    offset: int
    length: int


class MemberFolder:
    """A per-task reader and writer for a folder of multi-member gzip files.

    Use it as a context manager so that the last file read is closed on exit.
    """

    def __init__(self, folder: str):
        scheme, _, path = folder.partition(":")
        if scheme == "file":
            self._system = fs.LocalFileSystem()
            self._path = "/" + path.lstrip("/")
        else:
            self._system, self._path = fs.FileSystem.from_uri(
                folder.replace("s3a://", "s3://", 1)
            )
        self._open: tuple[str, NativeFile] | None = None

    def __enter__(self) -> MemberFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self._close()

    def write(
        self,
        members: Iterable[tuple[Label, bytes]],
        suffix: str,
        target_file_bytes: int,
    ) -> Iterator[list[tuple[Label, MemberLocation]]]:
        """Write labeled members to files of about `target_file_bytes` each.

        Yields the labels and locations of the members in each completed file. A file is written to
        a hidden temporary path and then renamed to its content hash, so writes are idempotent: a
        retried task overwrites the same files instead of creating duplicates.
        """
        members = iter(members)
        while member := next(members, None):
            self._system.create_dir(self._path)
            temp_path, digest, entries = (
                f"{self._path}/_{uuid.uuid4().hex}",
                hashlib.sha256(),
                [],
            )
            with self._system.open_output_stream(
                temp_path, None, buffer_size=1 << 20
            ) as stream:
                while member:
                    compressed = gzip.compress(member[1], _COMPRESSION_LEVEL, mtime=0)
                    entries.append((member[0], stream.tell(), len(compressed)))
                    stream.write(compressed)
                    digest.update(compressed)
                    has_capacity = (
                        stream.tell() < target_file_bytes
                        and len(entries) < _MEMBERS_PER_FILE
                    )
                    member = next(members, None) if has_capacity else None
            file_name = digest.hexdigest()[:32] + suffix
            self._system.move(temp_path, f"{self._path}/{file_name}")
            yield [
                (label, MemberLocation(file_name, offset, length))
                for label, offset, length in entries
            ]

    def read(self, file: str, offset: int, length: int) -> bytes:
        """Fetch one member with a range read, decompress it and verify its checksum."""
        if self._open is None or self._open[0] != file:
            self._close()
            self._open = file, self._system.open_input_file(f"{self._path}/{file}")
        return gzip.decompress(self._open[1].read_at(length, offset))

    def _close(self) -> None:
        if self._open:
            self._open[1].close()
        self._open = None

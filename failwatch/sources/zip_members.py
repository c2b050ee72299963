"""Decompress ZIP archives of Latin-1 text on the executors into blocks of complete lines.

Every archive also yields one block with no text that carries its ``status``. If any member is corrupt, the archive
yields only that block, so all members are validated before any text is emitted.
"""

import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructType

from failwatch.schemas import LONG, TEXT, layout

_BLOCK_BYTES = 2**18
_BATCH_BYTES = 2**24
_RANGE_BYTES = 2**22
_BLOCK_SCHEMA = layout(
    archive_name=TEXT, status=TEXT, member_name=TEXT, first_line_no=LONG, text=TEXT
)
# ``member`` is an index into the archive's central directory, or null in the row for the directory itself.
_MEMBER_SCHEMA = layout(
    archive_name=TEXT, path=TEXT, member=LONG, is_intact=BooleanType()
)

# Errors raised by archives that are truncated, corrupt, encrypted or use an unsupported compression method.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A storage read failed. This does not imply a corrupt archive, so the task fails and is retried."""


class RangedFile(io.RawIOBase):
    """A seekable file on any Arrow-supported filesystem that fetches only the requested byte ranges."""

    def __init__(self, uri: str):
        filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        self._file = filesystem.open_input_file(path)
        self._size, self._position = self._file.size(), 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("The position lies before the start of the file.")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        if (size := min(len(buffer), self._size - self._position)) <= 0:
            return 0
        try:
            buffer[:size] = self._file.read_at(size, self._position)
        except (OSError, ValueError) as error:
            raise StorageError(str(error)) from error
        self._position += size
        return size


def decompress_contents(archives_df: DataFrame) -> DataFrame:
    """Decompress archives given as ``archive_name`` and ``content`` into blocks. Each is handled by a single task."""

    def decompress(rows: Iterable[tuple]) -> Iterator[tuple]:
        for name, content in rows:
            archive = _try_open_zip(io.BytesIO(content))
            is_intact = archive is not None and all(
                _is_intact(archive, member) for member in archive.infolist()
            )
            yield _make_status_block(name, is_intact)
            for member in archive.infolist() if is_intact else ():
                yield from _read_member_blocks(name, archive, member)

    return _flat_map_partitions(
        archives_df.select("archive_name", "content"), decompress, _BLOCK_SCHEMA
    )


def decompress_files(archives_df: DataFrame) -> DataFrame:
    """Decompress archives of any size, given as ``archive_name`` and ``path``, into blocks.

    One task reads an archive's central directory. The members are then repartitioned across tasks, once for validation
    and once for decompression, and each task fetches only the byte ranges of its own members.
    """

    def list_members(rows: Iterable[tuple]) -> Iterator[tuple]:
        for archive, name, path in _with_open_archives(rows):
            yield name, path, None, archive is not None
            yield from (
                (name, path, member_index, True)
                for member_index in range(len(archive.infolist()) if archive else 0)
            )

    def validate_members(rows: Iterable[tuple]) -> Iterator[tuple]:
        for archive, name, path, member_index, is_intact in _with_open_archives(rows):
            yield name, path, member_index, (
                is_intact
                if member_index is None
                else _is_intact(archive, archive.infolist()[member_index])
            )

    def decompress_members(rows: Iterable[tuple]) -> Iterator[tuple]:
        for archive, name, _, member_index, is_intact in _with_open_archives(rows):
            if member_index is None:
                yield _make_status_block(name, is_intact)
            elif is_intact:
                yield from _read_member_blocks(
                    name, archive, archive.infolist()[member_index]
                )

    def repartition_members(df: DataFrame) -> DataFrame:
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(num_partitions).sortWithinPartitions("path", "member")

    members_df = _flat_map_partitions(
        archives_df.select("archive_name", "path"), list_members, _MEMBER_SCHEMA
    )
    validated_df = _flat_map_partitions(
        repartition_members(members_df), validate_members, _MEMBER_SCHEMA
    )
    with_archive_status_df = validated_df.withColumn(
        "is_intact", F.bool_and("is_intact").over(Window.partitionBy("path"))
    )
    return _flat_map_partitions(
        repartition_members(with_archive_status_df), decompress_members, _BLOCK_SCHEMA
    )


def _flat_map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[tuple]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply a generator function to each partition's rows and emit its output in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            tuple(cell.as_py() for cell in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        buffer, buffer_size = [], 0
        for row in func(input_rows):
            buffer.append(row)
            buffer_size += sum(len(cell) for cell in row if isinstance(cell, str))
            if buffer_size >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _with_open_archives(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Prepend the open archive to each row. Consecutive rows with the same path share one handle."""
    for path, path_rows in groupby(rows, itemgetter(1)):
        with io.BufferedReader(RangedFile(path), _RANGE_BYTES) as file:
            archive = _try_open_zip(file)
            yield from ((archive, *row) for row in path_rows)


def _try_open_zip(file: BinaryIO) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(file)
    except _CORRUPT_ARCHIVE_ERRORS:
        return None


def _is_intact(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> bool:
    try:
        with archive.open(member) as stream:
            while stream.read(_BLOCK_BYTES):
                pass
    except _CORRUPT_ARCHIVE_ERRORS:
        return False
    return True


def _make_status_block(name: str, is_intact: bool) -> tuple:
    return name, "ok" if is_intact else "unreadable", None, None, None


def _read_member_blocks(
    name: str, archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[tuple]:
    """Yield blocks of complete lines, each with its first line number. An empty member yields one empty line."""
    if member.is_dir():
        return
    line_no = 1
    with archive.open(member) as stream:
        while (chunk := stream.read(_BLOCK_BYTES) + stream.readline()) or line_no == 1:
            block = chunk.decode("latin-1").replace("\r\n", "\n").removesuffix("\n")
            yield name, "ok", member.filename, line_no, block
            line_no += block.count("\n") + 1

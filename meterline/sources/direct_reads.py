"""Read the files listed in a ``file_path`` column on the executors, using Arrow's file systems."""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

_URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(//[^/]*)?(/.*)", re.DOTALL)
_SPLIT_CHARS = 8 << 20


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and the path within it. Only scheme and host are parsed as a URI."""
    uri_match = _URI_PATTERN.fullmatch(path)
    if not uri_match or uri_match[1] == "file":
        return fs.LocalFileSystem(), uri_match[3] if uri_match else path
    scheme = "s3" if uri_match[1] == "s3a" else uri_match[1]
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}:{uri_match[2] or '//'}/")
    return filesystem, root.rstrip("/") + uri_match[3]


def with_file_metadata(files: DataFrame) -> DataFrame:
    """Add each file's ``size`` and ``modified`` time; both are null if the file does not exist."""

    def get_file_status(path: str) -> dict[str, object]:
        try:
            filesystem, fs_path = locate(path)
            info = filesystem.get_file_info(fs_path)
        except OSError:
            # The underlying error will surface when the file is read.
            return {"size": 0}
        if info.type == fs.FileType.NotFound:
            return {}
        return {"size": info.size or 0, "modified": info.mtime}

    @arrow_udf("size long, modified timestamp")
    def get_file_statuses(paths: pa.Array) -> pa.Array:
        fields = {"size": pa.int64(), "modified": pa.timestamp("us", "UTC")}
        return pa.array(
            list(map(get_file_status, paths.to_pylist())), pa.struct(fields)
        )

    return files.withColumn("status", get_file_statuses("file_path")).select(
        *files.columns, "status.*"
    )


def with_file_content(files: DataFrame) -> DataFrame:
    """Add the full content of each small file as ``value``, or null if it cannot be read."""

    def read_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, file_row in _iter_files(batches):
            try:
                with _open_input_stream(path) as stream:
                    content = stream.read()
            except OSError:
                content = None
            yield file_row.append_column("value", pa.array([content], pa.binary()))

    files_with_content = files.mapInArrow(
        read_contents, _extend_schema(files, "value binary")
    )
    return files_with_content.withColumn("value", col("value").cast("string"))


def read_lines(files: DataFrame) -> DataFrame:
    """Return one row per line, with the file columns, ``split``, ``line_order`` and ``line_text``.

    A null ``line_text`` indicates a read or decoding error. Each file is streamed by a single task,
    but divided into splits of bounded size for downstream processing.
    """

    def read_line_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path, file_row in _iter_files(batches):
            for split_index, lines in enumerate(_read_splits(path)):
                yield (
                    file_row.take([0] * len(lines))
                    .append_column("split", pa.repeat(split_index, len(lines)))
                    .append_column("line_order", pa.array(range(len(lines))))
                    .append_column("line_text", pa.array(lines, pa.string()))
                )

    schema = _extend_schema(files, "split long, line_order long, line_text string")
    return files.mapInArrow(read_line_batches, schema)


def _read_splits(path: str) -> Iterator[list[str | None]]:
    try:
        with io.TextIOWrapper(_open_input_stream(path), encoding="utf-8-sig") as reader:
            while lines := reader.readlines(_SPLIT_CHARS):
                yield [line.removesuffix("\n") for line in lines]
    except (OSError, UnicodeDecodeError):
        yield [None]


def _iter_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for row_index, path in enumerate(batch["file_path"].to_pylist()):
            yield path, batch.slice(row_index, 1)


def _extend_schema(files: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*files.schema, *StructType.fromDDL(columns_ddl)])


def _open_input_stream(path: str) -> pa.NativeFile:
    filesystem, fs_path = locate(path)
    return filesystem.open_input_stream(fs_path, compression="detect")

"""Read and write binary files through Spark.

Using Spark's writer supports any Hadoop file system and ensures that output from failed or
duplicate task attempts is discarded.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring

from meterline.llm.batches import configure_arrow_batch_size, rebatch_by_size
from meterline.sources.folders import Folder, as_glob

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.txt")
_GZIP_WBITS = 31


def read_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the given files or folders into ``path`` and ``content`` columns."""
    configure_arrow_batch_size(spark)
    files_df = spark.read.format("binaryFile").load(
        [as_glob(str(path)) for path in paths]
    )
    return files_df.select("path", "content")


def write_blocks(
    blocks_df: DataFrame, folder: Folder, suffix: str, max_per_file: int = 0
) -> None:
    """Concatenate a column of binary values into files numbered in row order.

    Every value must end in a zero byte. Spark's text writer requires a separator after each
    row, so that byte is stripped and written back as the line separator.
    """
    block = col(blocks_df.columns[0])
    lines_df = blocks_df.select(substring(block, 1, length(block) - 1).cast("string"))
    lines_df.write.option("maxRecordsPerFile", max_per_file).text(
        folder.path, "none", lineSep="\0"
    )
    matches = [_PART_FILE_PATTERN.fullmatch(name) for name in folder.names("part-*")]
    for index, match in enumerate(
        sorted(matches, key=lambda m: (int(m[1]), int(m[2])))
    ):
        folder.rename(match[0], f"{index:08d}{suffix}")


def write_gzip_members(
    records_df: DataFrame, folder: Folder, suffix: str, level: int = 6
) -> None:
    """Write a column of binary records as gzip files, with one gzip member per record."""

    def compress_record(record: bytes) -> bytes:
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        member = compressor.compress(record) + compressor.flush()
        # The last byte is the size's high byte. From 16 MiB, append an empty member to end in zero.
        return member + compress_record(b"") if member[-1] else member

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "record"):
            members = [
                compress_record(record) for record in batch["record"].to_pylist()
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    write_blocks(
        records_df.toDF("record").mapInArrow(compress, "member binary"), folder, suffix
    )

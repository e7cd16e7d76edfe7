"""Range partitioning that shuffles compressed columnar blocks to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from meterline import settings
from meterline.operators.ordering import SLICE_COL, SortOrder, RangeSlices

# Bytes a task buffers before flushing one block per slice.
_HELD_BYTES = 64 << 20
# Above this slice count, blocks hold too few rows to justify their header overhead.
_MAX_SLICES = 2_000


def partition_by_range(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Partition like ``repartitionByRange``, with bounded task sizes and a much smaller shuffle.

    Spark shuffles whole rows at eight bytes or more per field. Here each task encodes its rows as
    Parquet blocks per range slice, so the shuffle is about the size of the data in storage.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism

    def get_slice_count(row_count: int) -> int:
        required_tasks = -(-row_count // settings.TASK_MAX_ROWS.of(spark))
        return min(
            settings.get_sort_task_count(spark, row_count), max(cores, required_tasks)
        )

    slices = RangeSlices.cut(rows, order, get_slice_count)
    if not 1 < slices.count <= _MAX_SLICES:
        return slices.shuffled().drop(SLICE_COL)

    def get_columns_of_type(*types: type) -> list[str]:
        return [
            field.name for field in rows.schema if isinstance(field.dataType, types)
        ]

    parquet_options = {
        "compression": "zstd",
        "use_dictionary": get_columns_of_type(StringType, DoubleType),
        "column_encoding": dict.fromkeys(
            get_columns_of_type(LongType, TimestampNTZType), "BYTE_STREAM_SPLIT"
        ),
        "write_statistics": False,
    }

    def encode_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        slice_ids = batch[SLICE_COL].to_numpy()
        sort_indices = np.argsort(slice_ids, kind="stable")
        for indices in np.split(
            sort_indices, np.flatnonzero(np.diff(slice_ids[sort_indices])) + 1
        ):
            slice_batch = batch.take(indices)
            sink = pa.BufferOutputStream()
            pq.write_table(
                pa.table(slice_batch.drop_columns(SLICE_COL)), sink, **parquet_options
            )
            payload = [sink.getvalue().to_pybytes()]
            yield pa.record_batch(
                {SLICE_COL: slice_batch[SLICE_COL][:1], "block": payload}
            )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _HELD_BYTES:
                yield from encode_blocks(pa.concat_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from encode_blocks(pa.concat_batches(buffer))

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(block.as_buffer()))
                yield from parquet_file.iter_batches(use_threads=False)

    blocks_df = slices.rows.mapInArrow(
        encode_partition, f"{SLICE_COL} int, block binary"
    )
    return (
        RangeSlices(blocks_df, slices.count)
        .shuffled()
        .mapInArrow(decode_partition, rows.schema)
    )

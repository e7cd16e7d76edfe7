"""Read and write token ids as Re-Pair compressed binary shards, sorted by ascending ``doc_id``.

A dataset is a directory containing ``shards/00000000.rpt`` and so on, plus a Parquet table
``index`` with one row per file. Each file is a sequence of shards with this little-endian layout:

- a header: ``RPT1``, the body's size and CRC-32, and the token count;
- a body of arrays in NumPy's ``.npy`` format: the document ids, each document's end token offset,
  and the six fields of the shard's ``Grammar``. Documents with a null id come last;
- a zero byte.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    octet_length,
    spark_partition_id,
    substring_index,
    xxhash64,
)

from meterline import settings
from meterline.llm.batches import configure_arrow_batch_size, rebatch_by_size, iter_rows
from meterline.llm.binary_files import read_files, write_blocks
from meterline.llm.encoding import create_encoder
from meterline.llm.grammar import Grammar
from meterline.llm.words import null_to_empty
from meterline.operators.lookup import LookupTable
from meterline.operators.ordering import with_running_totals
from meterline.sources.folders import Folder, as_glob
from meterline.sources.scratch import materialize

SHARD_TEXT_BYTES = 2 << 20
# Readers load a whole file into memory; this many shards is about 15 MB.
SHARDS_PER_FILE = 16
# Give each task this many shards so that its word cache is reused across them.
_SHARDS_PER_TASK = 32

_MAGIC = b"RPT1"
_HEADER_FORMAT = "<4sQIQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_FILE_SUMMARY_SCHEMA = "file string, n_tokens long, first_doc_id long, last_doc_id long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class Shard(NamedTuple):
    """Consecutive documents whose token ids are compressed with a shared grammar."""

    doc_ids: np.ndarray
    ends: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        """Serialize the shard to its on-disk format."""
        stream = io.BytesIO()
        for array in (self.doc_ids, self.ends, *self.grammar):
            np.save(stream, array)
        body = stream.getvalue()
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, len(body), zlib.crc32(body), self.ends[-1]
        )
        return header + body + b"\0"


def iter_shards(content: bytes) -> Iterator[Shard]:
    """Yield the shards in a file, raising ``ValueError`` on a corrupt shard."""
    stream = io.BytesIO(content)
    while header := stream.read(_HEADER_BYTES):
        magic, size, checksum, _ = struct.unpack(
            _HEADER_FORMAT, header.ljust(_HEADER_BYTES)
        )
        body = stream.read(min(size, len(content)))
        if magic != _MAGIC or zlib.crc32(body) != checksum or stream.read(1) != b"\0":
            raise ValueError(f"damaged token shard before byte {stream.tell()}")
        body_stream = io.BytesIO(body)
        doc_ids = np.load(body_stream)
        ends = np.load(body_stream)
        yield Shard(
            doc_ids, ends, Grammar(*[np.load(body_stream) for _ in Grammar._fields])
        )


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and publish the dataset at a new path.

    The texts are range-partitioned by ``doc_id`` in one shuffle, and each task holds one shard in
    memory at a time. ``tokenizer_path`` is a ``tokenizers`` JSON file needed only on the driver.

    Null text is treated as empty and yields only ``end_id``. Texts are never split, so a very long
    one produces a larger shard. Null ids sort last, rows with the same id are ordered by text hash,
    and duplicate rows are preserved. Other columns are ignored. Empty input gives an empty dataset.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    configure_arrow_batch_size(spark)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_size(batches, "text", shard_text_bytes):
            encoder = encoder or create_encoder(tokenizer_json)
            token_ids, ends = encoder.encode(batch["text"])
            grammar = Grammar.compress(np.insert(token_ids, ends, end_id))
            ends = ends + np.arange(1, len(ends) + 1)
            shard = Shard(batch["doc_id"].drop_null().to_numpy(), ends, grammar)
            yield pa.record_batch({"shard": [shard.to_bytes()]})

    rows = docs.select(
        col("doc_id").cast("long"),
        null_to_empty("text").alias("text"),
        xxhash64(null_to_empty("text")).alias("tie"),
        # Salt with the source partition id to spread heavily duplicated rows across ranges.
        spark_partition_id().alias("origin"),
    )
    sort_keys = [asc_nulls_last("doc_id"), "tie", "origin"]
    text_bytes = rows.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_partitions = min(
        text_bytes // (_SHARDS_PER_TASK * shard_text_bytes), settings.MAX_SORT_TASKS
    )
    partitioned = rows.repartitionByRange(
        max(min_partitions, spark.sparkContext.defaultParallelism), *sort_keys
    )
    texts = partitioned.sortWithinPartitions(*sort_keys).select("doc_id", "text")
    with Folder(spark, path).creating() as staging_dir:
        shards = texts.mapInArrow(encode_partition, "shard binary")
        write_blocks(shards, staging_dir / "shards", ".rpt", SHARDS_PER_FILE)
        file_stats = _read_shard_files(spark, (staging_dir / "shards").path).mapInArrow(
            _summarize_files, _FILE_SUMMARY_SCHEMA
        )
        start = (col("n_tokens_through") - col("n_tokens")).alias("start")
        index = with_running_totals(materialize(file_stats), ["n_tokens"], ["file"])
        index.select(*file_stats.columns, start).write.parquet(
            (staging_dir / "index").path
        )


def read_token_shards(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read shards as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds its token ids as
    little-endian uint32 values. ``between`` is an optional inclusive ``doc_id`` range: only
    documents in that range are decoded, and files outside it are pruned.
    """
    shards_dir = f"{path}/shards"
    index = spark.read.schema(f"{_FILE_SUMMARY_SCHEMA}, start long").parquet(
        as_glob(f"{path}/index")
    )
    paths = [shards_dir]
    if between:
        overlaps = (index["last_doc_id"] >= between[0]) & (
            index["first_doc_id"] <= between[1]
        )
        index = index.filter(overlaps)
        paths = [f"{shards_dir}/{name}" for (name,) in index.select("file").collect()]
    files = LookupTable(index.select("file", "start"), ["file"]).attach(
        _read_shard_files(spark, *paths)
    )
    return files.mapInArrow(
        partial(_decode_documents, between=between), _DOCUMENT_SCHEMA
    )


def _read_shard_files(spark: SparkSession, *paths: str) -> DataFrame:
    file_name = substring_index("path", "/", -1).alias("file")
    return read_files(spark, *paths).select(file_name, "content")


def _summarize_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in iter_rows(batches):
        n_tokens, doc_ids = 0, []
        for shard in iter_shards(file["content"]):
            n_tokens += int(shard.ends[-1])
            doc_ids += [*shard.doc_ids[:1], *shard.doc_ids[-1:]]
        yield pa.record_batch(
            {
                "file": [file["file"]],
                "n_tokens": [n_tokens],
                "first_doc_id": pa.array([min(doc_ids, default=None)], pa.int64()),
                "last_doc_id": pa.array([max(doc_ids, default=None)], pa.int64()),
            }
        )


def _decode_documents(
    batches: Iterable[pa.RecordBatch], between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for file in iter_rows(batches):
        shard_start = file["start"]
        for doc_ids, ends, grammar in iter_shards(file["content"]):
            first, stop = 0, len(ends)
            if between:
                first = int(np.searchsorted(doc_ids, between[0]))
                stop = int(np.searchsorted(doc_ids, between[1], side="right"))
            if first < stop:
                offsets = np.r_[0, ends][first : stop + 1]
                token_ids = grammar.expand(int(offsets[0]), int(offsets[-1]))
                byte_offsets = ((offsets - offsets[0]) * token_ids.itemsize).astype(
                    np.int32
                )
                buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
                null_doc_ids = pa.nulls(len(ends) - len(doc_ids), pa.int64())
                yield pa.record_batch(
                    {
                        "doc_id": pa.concat_arrays([pa.array(doc_ids), null_doc_ids])[
                            first:stop
                        ],
                        "start": shard_start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.Array.from_buffers(
                            pa.binary(), stop - first, buffers
                        ),
                    }
                )
            shard_start += int(ends[-1])

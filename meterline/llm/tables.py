"""Schemas and a reader for the text tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from meterline.sources.datasets import read_parquet, table_path

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_COLUMNS = {
    "documents": dict(
        doc_id=_LONG, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_LONG
    ),
    "benchmark": dict(item_id=_LONG, text=_TEXT),
    "labels": dict(doc_id=_LONG, quality=_INT, toxic=_INT),
    "pages": dict(page_id=_LONG, url=_TEXT, html=_TEXT),
    "conversations": dict(conv_id=_LONG, turn=_LONG, role=_TEXT, text=_TEXT),
}
SCHEMAS = {
    name: StructType([StructField(*column) for column in columns.items()])
    for name, columns in _COLUMNS.items()
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table from ``data_dir`` using its declared schema."""
    return read_parquet(spark, [table_path(data_dir, table_name)], SCHEMAS[table_name])

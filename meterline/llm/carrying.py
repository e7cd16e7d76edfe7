"""Pass input columns through an operator without colliding with its intermediate columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, struct, unhex

from meterline.llm.words import null_to_empty

ROW_COL = "row"
TEXT_KEY_COL = "text_key"


def text_key() -> Column:
    """Return the SHA-256 of ``text`` as a join key for results, so ids may be null or duplicate."""
    return unhex(sha2(null_to_empty("text"), 256)).alias(TEXT_KEY_COL)


def pack_columns(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Pack the given columns (all by default) into a single struct column, ``ROW_COL``."""
    quoted_names = [
        "`" + name.replace("`", "``") + "`" for name in columns or df.columns
    ]
    return struct(*quoted_names).alias(ROW_COL)


def unpack_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack ``ROW_COL`` and append ``result_cols``, replacing any columns with the same names."""
    names = [
        name
        for name in df.schema[ROW_COL].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*[col(ROW_COL)[name].alias(name) for name in names], *result_cols)

"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from meterline.sources.folders import Folder, as_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage"
            )
        folder = tempfile.mkdtemp(prefix="meterline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(
    spark: SparkSession, prefix: str
) -> AbstractContextManager[Folder]:
    """Create a folder for intermediate tables that is deleted when the ``with`` block exits."""
    return Folder(spark, get_shared_folder(spark)).temporary(prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Like ``materialize``, but write a Parquet table so that downstream reads can prune columns.

    This also suits iterative state: a checkpoint inherits the size estimates of upstream joins,
    which multiply with each iteration until query planning stalls. Pass a ``temporary_folder`` as
    ``folder`` to have the table deleted along with it.
    """
    spark = df.sparkSession
    path = (
        (folder / uuid.uuid4().hex).path
        if folder
        else new_scratch_path(spark, "pinned")
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(as_glob(path))

"""Exceptions that identify which ETL stage failed."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


class StageError(RuntimeError):
    """Base class for ETL stage failures. The original error is chained as ``__cause__``."""

    stage = "unknown"

    def __init__(self, detail: object) -> None:
        super().__init__(f"{self.stage} failed: {detail}")


class ExtractError(StageError):
    """The source is missing or cannot be read."""

    stage = "extract"


class NoReadableFilesError(ExtractError):
    """No file could be read, so nothing was published. ``files`` is the file report."""

    def __init__(self, files: DataFrame) -> None:
        super().__init__("the source has no file that could be read")
        self.files = files


class TransformError(StageError):
    """The records could not be validated."""

    stage = "transform"


class LoadError(StageError):
    """The tables could not be written."""

    stage = "load"


@contextmanager
def stage(error_type: type[StageError]) -> Iterator[None]:
    """Log the start of a stage and wrap its exceptions in that stage's error type.

    A single Spark job reads, validates and writes the records. Within that job, file read failures
    are still raised as ``ExtractError`` and write failures as ``LoadError``.
    """
    logger.info("Starting %s", error_type.stage)
    try:
        yield
    except StageError:
        raise
    except Exception as error:
        if error_type is TransformError:
            errors_by_code = {
                "FAILED_READ_FILE": ExtractError,
                "TASK_WRITE_FAILED": LoadError,
            }
            error_type = next(
                (errors_by_code[code] for code in errors_by_code if code in str(error)),
                error_type,
            )
        raise error_type(error) from error

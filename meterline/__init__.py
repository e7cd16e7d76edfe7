"""Validated CSV ingestion, keyed trip tables and revenue analytics on Apache Spark."""

import logging

__version__ = "0.2.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())

"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve the columns of ``docs``.
Empty tables pass through, and each operator documents how it handles nulls and duplicates.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from meterline.llm.decontamination import drop_contaminated
from meterline.llm.mixing import assign_cyclic_weights, mix_sources
from meterline.llm.quality_rules import drop_low_quality
from meterline.llm.queries import SOURCE_WEIGHT_CYCLE, write_and_summarize_shards
from meterline.llm.simhash import drop_near_duplicates
from meterline.llm.tables import read_corpus
from meterline.session import build_session
from meterline.sources.scratch import (
    materialize_as_table,
    new_scratch_path,
    temporary_folder,
)

logger = logging.getLogger(__name__)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and SimHash near-duplicates, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, emitting each document zero, one or two times."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write token shards (to shared scratch space by default) and return a per-document summary."""
    target = target or new_scratch_path(spark, "tokens")
    logger.info("Writing token shards to %s", target)
    return write_and_summarize_shards(docs, target)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_to_weights),
    ("token_shards", write_tokens),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    *preprocessing_stages, (_, encode) = STAGES
    docs = read_corpus(spark, sf_dir)
    with temporary_folder(spark, "pipeline") as staging_dir:
        for _, stage in preprocessing_stages:
            docs = materialize_as_table(stage(spark, docs, sf_dir), staging_dir)
        return materialize_as_table(encode(spark, docs, sf_dir, target))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source", required=True, help="a folder with documents and benchmark"
    )
    parser.add_argument(
        "--target", required=True, help="a new folder for the token shards"
    )
    args = parser.parse_args()
    listed = run_pipeline(build_session("corpus-pipeline"), args.source, args.target)
    listed.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()

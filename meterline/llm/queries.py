"""Entry points that run the text processing jobs on a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from meterline.llm.decontamination import with_contamination
from meterline.llm.mixing import assign_cyclic_weights, plan_mix
from meterline.llm.quality_network import fit_quality_network, with_quality_score
from meterline.llm.quality_rules import evaluate_quality
from meterline.llm.secret_examples import build_training_examples
from meterline.llm.secret_scan import PATTERN_KINDS, SecretTagger, with_secret_spans
from meterline.llm.simhash import with_duplicate_groups
from meterline.llm.tables import read_corpus
from meterline.llm.token_shards import read_token_shards, write_token_shards
from meterline.sources.scratch import new_scratch_path

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
FOLDS = 5
MIN_QUALITY_SCORE = 0.3
TOKENIZER_NAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and the keep decision from the weighted quality rules."""
    return evaluate_quality(read_corpus(spark, data_dir), carry=["doc_id"]).rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level network, holding out one of five folds of labels."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    network = fit_quality_network(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return with_quality_score(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the regex matches, plus all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    tagger = SecretTagger.fit(build_training_examples(docs))
    return with_secret_spans(docs, tagger, whole_matches=True).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(serialize_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's minimum id, at Hamming distance <= 2."""
    groups = with_duplicate_groups(read_corpus(spark, data_dir), carry=["doc_id"])
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return with_contamination(read_corpus(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5x the corpus size."""
    docs = read_corpus(spark, data_dir)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def token_shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read the files back and summarize them."""
    return write_and_summarize_shards(
        read_corpus(spark, data_dir), new_scratch_path(spark, "tokens")
    )


def write_and_summarize_shards(
    docs: DataFrame, output_path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards and read back each document's offset, token count and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}")
    write_token_shards(
        docs, output_path, os.path.join(tokenizer_dir, TOKENIZER_NAME), EOS_TOKEN_ID
    )
    return read_token_shards(docs.sparkSession, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )

"""Run one text operator on Parquet tables and write the result to a new directory."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterline.llm.binary_files import read_files
from meterline.llm.chat_format import format_chats
from meterline.llm.decontamination import drop_contaminated
from meterline.llm.mixing import Budget, mix_sources
from meterline.llm.quality_network import fit_quality_network, with_quality_score
from meterline.llm.quality_rules import drop_low_quality
from meterline.llm.secret_examples import build_training_examples
from meterline.llm.secret_scan import SecretTagger, redact_secrets, with_secret_spans
from meterline.llm.simhash import drop_near_duplicates
from meterline.llm.token_shards import write_token_shards
from meterline.llm.url_lists import drop_blocked
from meterline.llm.warc import convert_arc
from meterline.session import build_session
from meterline.sources.folders import Folder, as_glob


def filter_urls(spark: SparkSession, source: str, target: str, entries: str) -> None:
    """Drop captures whose URL was blocklisted at fetch time."""
    drop_blocked(spark.read.parquet(source), spark.read.parquet(entries)).write.parquet(
        target
    )


def arc_to_warc(spark: SparkSession, source: str, target: str) -> None:
    """Convert a directory of ARC files to WARC files."""
    Folder(spark, as_glob(source)).refuse_hidden_files()
    convert_arc(read_files(spark, source), target)


def filter_quality(spark: SparkSession, source: str, target: str) -> None:
    """Drop documents rejected by a weighted vote of the quality rules."""
    drop_low_quality(spark.read.parquet(source)).write.parquet(target)


def score_quality(spark: SparkSession, source: str, target: str, labels: str) -> None:
    """Train a quality model on a table of labels and score every document."""
    docs = spark.read.parquet(source)
    model = fit_quality_network(docs, spark.read.parquet(labels))
    with_quality_score(docs, model).write.parquet(target)


def mask_secrets(spark: SparkSession, source: str, target: str) -> None:
    """Redact credentials in every document and record their spans."""
    docs = spark.read.parquet(source)
    tagged_df = with_secret_spans(docs, SecretTagger.fit(build_training_examples(docs)))
    tagged_df.withColumn(
        "text", redact_secrets(tagged_df["text"], tagged_df["secrets"])
    ).write.parquet(target)


def deduplicate(spark: SparkSession, source: str, target: str) -> None:
    """Keep one document from each cluster of near-duplicates."""
    drop_near_duplicates(spark.read.parquet(source)).write.parquet(target)


def decontaminate(
    spark: SparkSession, source: str, target: str, benchmark: str
) -> None:
    """Drop documents that contain a passage from a benchmark item."""
    docs = spark.read.parquet(source)
    drop_contaminated(docs, spark.read.parquet(benchmark)).write.parquet(target)


def mix(
    spark: SparkSession, source: str, target: str, weights: str, share: float
) -> None:
    """Resample sources using a table of weights, targeting a fraction of the corpus size."""
    docs = spark.read.parquet(source)
    mix_sources(docs, spark.read.parquet(weights), Budget(share)).write.parquet(target)


def format_chat(spark: SparkSession, source: str, target: str) -> None:
    """Format JSON Lines chat records as training text with a loss mask."""
    format_chats(spark.read.text(source).toDF("record")).write.parquet(target)


def tokenize(
    spark: SparkSession, source: str, target: str, tokenizer: str, end_id: int
) -> None:
    """Encode documents as token shards, using a tokenizer loaded from a JSON file."""
    write_token_shards(spark.read.parquet(source), target, tokenizer, end_id)


# Required options for each command, in addition to source and target.
_OPTIONS = {
    filter_urls: {"entries": str},
    arc_to_warc: {},
    filter_quality: {},
    score_quality: {"labels": str},
    mask_secrets: {},
    deduplicate: {},
    decontaminate: {"benchmark": str},
    mix: {"weights": str, "share": float},
    format_chat: {},
    tokenize: {"tokenizer": str, "end-id": int},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = argparse.ArgumentParser(
        prog="python -m meterline.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in _OPTIONS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, arg_type in {"source": str, "target": str, **options}.items():
            subparser.add_argument(f"--{name}", required=True, type=arg_type)
    args = vars(parser.parse_args(argv))
    args.pop("job")(SparkSession.getActiveSession() or build_session(), **args)


if __name__ == "__main__":
    main()

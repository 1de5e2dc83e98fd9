"""Command-line interface for the corpus operators: python -m milepost.llm COMMAND ..."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import fingerprints, jobs, personal_data, token_counts
from milepost.llm.sharding import ShardedCorpus
from milepost.llm.tables import CorpusTables
from milepost.session import build_session

Arguments = argparse.Namespace

REPORTS = {
    "toxicity": jobs.toxicity_scores,
    "quality": jobs.quality_scores,
    "personal-data": jobs.personal_data_spans,
    "near-duplicates": jobs.near_duplicate_classes,
    "contamination": jobs.benchmark_contamination,
    "language-model": jobs.language_model_scores,
    "mix": jobs.source_mix,
}


def shard_count(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("there must be at least one shard")
    return int(text)


OPTIONS = {
    "report": {"choices": REPORTS, "help": "what to report on"},
    "--data-dir": {
        "help": "holds documents.parquet, and labels.parquet or benchmark.parquet where needed"
    },
    "--corpus-dir": {"help": "the folder of the sharded corpus"},
    "--shards": {"type": shard_count, "help": "how many shards there are to be"},
    "--rank-file": {
        "help": "a byte-level vocabulary; by default the one in the folder TOKENIZER_DIR"
    },
    "--output": {
        "help": "a new folder for the result as Parquet; without it the first rows are printed"
    },
}


def report_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in report with one row per document."""
    return REPORTS[args.report](spark, args.data_dir)


def mask_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Mask personal data in all documents with placeholder tags."""
    return personal_data.mask_personal_data(
        CorpusTables(spark, args.data_dir).documents()
    )


def fingerprint_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """List each document's fingerprint."""
    documents = CorpusTables(spark, args.data_dir).documents()
    return fingerprints.with_fingerprints(documents).select("doc_id", "fingerprint")


def count_tokens_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add token counts to the documents, with the trees used to update the counts incrementally after edits."""
    documents = CorpusTables(spark, args.data_dir).documents()
    return token_counts.count_tokens(documents, token_counts.Tokenizer(args.rank_file))


def shard_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the documents as a new corpus of equal-sized shards."""
    ShardedCorpus.create(
        CorpusTables(spark, args.data_dir).documents(), args.corpus_dir, args.shards
    )
    return reshard_command(spark, args)


def reshard_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebalance a stored corpus across the given number of shards, moving the fewest bytes, and list shard sizes."""
    corpus = ShardedCorpus(spark, args.corpus_dir)
    corpus.reshard(corpus.even_capacities(args.shards))
    totals = (F.sum(name).alias(name) for name in ("rows", "bytes"))
    return corpus.manifest().groupBy("shard").agg(*totals).orderBy("shard")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="milepost.llm", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(dest="name", required=True)

    def add_command(
        name: str, command: Callable, required: str, optional: str = ""
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required.split():
            subparser.add_argument(
                option,
                **OPTIONS[option],
                **({"required": True} if "--" in option else {}),
            )
        for option in (*optional.split(), "--output"):
            subparser.add_argument(option, **OPTIONS[option])

    add_command("report", report_command, "report --data-dir")
    add_command("mask", mask_command, "--data-dir")
    add_command("fingerprint", fingerprint_command, "--data-dir")
    add_command("count-tokens", count_tokens_command, "--data-dir", "--rank-file")
    add_command("shard", shard_command, "--data-dir --corpus-dir --shards")
    add_command("reshard", reshard_command, "--corpus-dir --shards")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.command(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=80)

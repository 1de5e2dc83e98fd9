"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix sources and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES_DIR OUTPUT_DIR

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but the last
preserve the input schema. Null text is treated as empty, rows with null or duplicate ids are evaluated on their
own text, and empty input produces empty output. See `milepost.llm` for details on each operator.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from milepost.llm import decontamination, mixing, near_duplicates, toxicity
from milepost.llm.jobs import SOURCE_WEIGHTS
from milepost.llm.sharding import ShardedCorpus
from milepost.llm.tables import CorpusTables
from milepost.session import build_session
from milepost.sources.folders import Folder, escape_glob
from milepost.sources.scratch import create_scratch_folder

NUM_SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents with a probability above 0.5."""
    return toxicity.fit_toxicity(
        docs, CorpusTables(spark, sf_dir).training_labels()
    ).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return decontamination.decontaminate(docs, CorpusTables(spark, sf_dir).benchmark())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words, dropping documents with no words."""
    return mixing.mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def shard_evenly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard documents by content and rebalance by byte size; adds or replaces `size`, `shard` and `slot`."""
    corpus = ShardedCorpus.create(
        docs, create_scratch_folder(spark, "shards"), NUM_SHARDS
    )
    corpus.reshard(corpus.even_capacities(NUM_SHARDS))
    return corpus.read()


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard_evenly),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages in order, writing each stage's output as Parquet for the next one to read.

    Each stage writes to its own subdirectory of `output_dir`, which defaults to scratch space. Stages with existing
    output are skipped so that an interrupted job can resume; new input therefore needs a new directory.
    """
    output = Folder(spark, output_dir or create_scratch_folder(spark, "corpus"))
    docs = CorpusTables(spark, sf_dir).documents()
    for name, stage in STAGES:
        if not output.matches(name):
            with output.temporary("_unfinished") as staging:
                stage(spark, docs, sf_dir).write.parquet(
                    output.locate(f"{staging}/{name}")
                )
                output.move(f"{staging}/{name}", name)
        docs = spark.read.parquet(escape_glob(output.locate(name)))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables_dir",
        help="holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="gets a folder for each stage")
    args = parser.parse_args()
    shards_df = run(build_session(), args.tables_dir, args.output_dir)
    shards_df.groupBy("shard").agg({"*": "count", "size": "sum"}).orderBy("shard").show(
        NUM_SHARDS
    )


if __name__ == "__main__":
    main()

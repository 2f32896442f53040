"""Build training shards from raw documents: toxicity filtering, near-deduplication, decontamination, mixing, sharding.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the source tables.
Every stage processes the full text, passes unknown columns through unchanged, and returns an empty DataFrame for
empty input.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from curbline.llm import queries
from curbline.llm.cli import run_job
from curbline.llm.decontamination import drop_contaminated
from curbline.llm.mixing import mix_sources
from curbline.llm.near_dedup import drop_near_duplicates
from curbline.llm.sharding import assign_shards, write_shards
from curbline.llm.toxicity import drop_toxic
from curbline.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in `sf_dir`.

    Rows are scored on text only, with null treated as empty, so duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using an 80% similarity threshold on five-word shingles.

    Null ids sort last. Rows with the same id and text are deduplicated; all other rows with no words are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`.

    Rows are checked on text only. Null and empty texts are kept, as are all duplicates of an uncontaminated row.
    """
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Upsampled rows keep their id.

    Rows with a null source are treated as one source, duplicates count separately, and rows with no words are dropped.
    """
    weights = queries.build_round_robin_weights(docs)
    mixed = mix_sources(
        docs,
        weights,
        queries.MIX_TOTAL_RATIO,
        queries.MIX_MAX_EPOCHS,
        epoch_column=None,
    )
    return (
        mixed.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, overwriting any existing columns with those names.

    Identical texts, including nulls, go to the same shard. Each duplicate row gets its own slot.
    """
    return assign_shards(docs, queries.NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training shards, one folder each."
    )
    return run_job(
        parser,
        argv,
        lambda spark, args: write_shards(run(spark, args.tables), args.output),
    )


if __name__ == "__main__":
    sys.exit(main())

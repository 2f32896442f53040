"""Command-line interface that runs one corpus operator on a directory of tables and writes the result."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from curbline.llm import queries
from curbline.session import build_session
from curbline.sources.filesystem import SharedPath
from curbline.sources.scratch import temporary_steps

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.license_findings,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.deduplicated_lines,
        queries.near_duplicate_groups,
        queries.benchmark_leaks,
        queries.source_mix,
        queries.shard_assignment,
        queries.nearest_embeddings,
    )
}


def run_job(
    parser: argparse.ArgumentParser,
    argv: Sequence[str] | None,
    job: Callable[[SparkSession, argparse.Namespace], None],
) -> int:
    """Run a job that reads the `tables` directory and writes the `output` directory, and return the exit code.

    Fail before doing any work if `output` already exists. Intermediate tables are removed at the end.
    """
    parser.add_argument(
        "tables",
        help="folder with documents.parquet and whatever other tables are read",
    )
    parser.add_argument("output", help="new folder for the result, as Parquet")
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if SharedPath(spark, args.output).exists():
        print(f"{parser.prog}: {args.output} already exists", file=sys.stderr)
        return 1
    with temporary_steps():
        job(spark, args)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="curbline.llm",
        description="Run one corpus operator over a folder of Parquet tables.",
        epilog="\n".join(
            f"{name}: {query.__doc__.splitlines()[0]}"
            for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    return run_job(
        parser,
        argv,
        lambda spark, args: QUERIES[args.name](spark, args.tables).write.parquet(
            args.output
        ),
    )

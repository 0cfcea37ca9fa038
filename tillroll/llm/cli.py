"""Command-line interface. Master, memory and checkpoint directory come from the Spark config."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.llm import jobs
from tillroll.storage import files

_JOBS = (
    jobs.extract_page_texts,
    jobs.scan_licences,
    jobs.judge_quality,
    jobs.identify_languages,
    jobs.group_near_duplicates,
    jobs.find_nearest_embeddings,
    jobs.allot_source_mix,
    jobs.format_chats,
    jobs.encode_documents,
    jobs.shard_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given in ``argv`` or on the command line, and write its result as Parquet."""
    arguments = _build_parser().parse_args(argv)
    job = arguments.job
    data_dir = arguments.data_dir
    result_path = arguments.result_path
    spark = SparkSession.builder.appName(f"tillroll {job.__name__}").getOrCreate()
    if files.exists(spark, result_path):
        raise SystemExit(f"{result_path} exists already")
    if job is jobs.shard_documents:
        job(spark, data_dir, output_path=result_path)
    else:
        job(spark, data_dir).write.parquet(result_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillroll.llm", description="Prepare text corpora on Spark"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description, description=description
        )
        subparser.add_argument("data_dir", help="the folder of tables")
        subparser.add_argument("result_path", help="a new folder for the result")
        subparser.set_defaults(job=job)
    return parser

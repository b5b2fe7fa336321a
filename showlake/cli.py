"""The command line: build, update and maintain a lakehouse, report from it, or run any single job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from showlake.incremental.batches import apply_batch
from showlake.incremental.purge import purge_orphaned_rows
from showlake.jobs import JOBS
from showlake.plans.bronze import run_bronze, summarize_bronze
from showlake.plans.gold import validate_gold, run_gold, summarize_gold
from showlake.plans.inventory import count_layers
from showlake.plans.layouts import compact_entities, compact_fact, compact_gold
from showlake.plans.refresh import run_refresh, run_silver_from_bronze
from showlake.plans.reports import REPORTS, run_report
from showlake.plans.retention import SNAPSHOTS_TO_KEEP, expire_snapshots, list_snapshots
from showlake.plans.silver import summarize_silver
from showlake.scratch import scratch_scope
from showlake.session import build_session
from showlake.sources.delivered import read_records, read_table
from showlake.sources.landing import read_landing_folder, stream_landing_folder
from showlake.streaming.landing import build_lakehouse_refresh_job
from showlake.tables.catalog import BatchId, MissingTable
from showlake.tables.lakehouse import Lakehouse

_LANDING_HELP = "folder that holds raw/shows, raw/episodes and raw/cast"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Any failure is raised, so that a scheduler sees a non-zero exit code."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if arguments.command != "run" and not (arguments.lakehouse or arguments.root):
        raise SystemExit("Name the lakehouse with --root, --lakehouse or both")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("showlake").setLevel(logging.INFO)
    with scratch_scope():
        try:
            result = arguments.run(spark or build_session(), arguments)
        except (MissingTable, FileNotFoundError) as missing:
            raise SystemExit(str(missing)) from missing
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            result.show(
                truncate=False if arguments.command in ("copies", "expire") else 40
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="showlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs that 'run' knows")

    def command(run) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.add_argument(
            "--root", help="folder of the lakehouse; by default the session's warehouse"
        )
        added.add_argument(
            "--lakehouse", help="prefix of the three schemas' names in Spark SQL"
        )
        added.add_argument(
            "--output",
            help="new Parquet folder for the whole result; by default a preview is shown",
        )
        added.set_defaults(run=run)
        return added

    def loading(run) -> argparse.ArgumentParser:
        added = command(run)
        source = added.add_mutually_exclusive_group(required=True)
        source.add_argument("--landing", help=_LANDING_HELP)
        source.add_argument("--data", help="folder that holds landing_files.parquet")
        added.add_argument(
            "--keep-source",
            action="store_true",
            help="keep each whole JSON object in bronze as well",
        )
        return added

    loading(_refresh).add_argument(
        "--run-id", help="give the id of a failed run to resume it"
    )
    loading(_bronze)
    for run in (_silver, _gold, _purge, _compact, _check, _copies):
        command(run)

    apply = command(_apply)
    apply.add_argument(
        "--data",
        required=True,
        help="folder with the new raw_shows, raw_episodes and raw_cast",
    )
    apply.add_argument(
        "--batch",
        required=True,
        help="a name for the batch, such as its day; reuse it to resume",
    )

    stream = command(_stream)
    stream.add_argument("--landing", required=True, help=_LANDING_HELP)
    stream.add_argument("--files-per-batch", type=int, default=10_000)
    stream.add_argument(
        "--every",
        help="an interval such as '5 minutes'; by default it stops once it has caught up",
    )

    command(_expire).add_argument(
        "--keep",
        type=int,
        default=SNAPSHOTS_TO_KEEP,
        help="copies to keep of each table",
    )
    command(_report).add_argument("name", choices=REPORTS)

    run = command(_run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "--data", required=True, help="folder that holds the delivered tables"
    )
    run.add_argument(
        "--landing",
        help="folder for the files of a job that lands some and then loads them",
    )
    return parser


def _house(spark: SparkSession, arguments: argparse.Namespace) -> Lakehouse:
    return Lakehouse.named(spark, arguments.lakehouse, arguments.root)


def _open_lakehouse(spark: SparkSession, arguments: argparse.Namespace) -> Lakehouse:
    return Lakehouse.open(spark, arguments.root, arguments.lakehouse)


def _read_landing_files(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    if arguments.landing:
        return read_landing_folder(spark, arguments.landing)
    return read_table(spark, arguments.data, "landing_files")


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """rebuild bronze, silver and gold from landed files"""
    house = _house(spark, arguments)
    run_refresh(
        _read_landing_files(spark, arguments),
        house,
        arguments.run_id,
        keep_source=arguments.keep_source,
    )
    return count_layers(house)


def _bronze(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """rebuild bronze alone from landed files"""
    house = _house(spark, arguments)
    run_bronze(
        _read_landing_files(spark, arguments), house, keep_source=arguments.keep_source
    )
    return summarize_bronze(house)


def _silver(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """rebuild silver and the fact from the stored bronze tables"""
    house = _open_lakehouse(spark, arguments)
    run_silver_from_bronze(house)
    return summarize_silver(house)


def _gold(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """rebuild gold from the stored silver tables"""
    house = _open_lakehouse(spark, arguments)
    run_gold(house)
    return summarize_gold(house)


def _apply(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """carry a batch of raw rows through all stored tables, without a reload"""
    house = _open_lakehouse(spark, arguments)
    apply_batch(house, read_records(spark, arguments.data), BatchId(arguments.batch))
    return count_layers(house)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """carry newly landed files through all tables as they arrive"""
    files = stream_landing_folder(spark, arguments.landing, arguments.files_per_batch)
    job = build_lakehouse_refresh_job(files, _house(spark, arguments))
    job.start(arguments.every).awaitTermination()
    return job.result()


def _purge(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """delete the episodes and credits of unlisted shows from all stored tables"""
    house = _open_lakehouse(spark, arguments)
    purge_orphaned_rows(house)
    return count_layers(house)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """compact and cluster the stored tables, dropping the rows that merges have replaced"""
    house = _open_lakehouse(spark, arguments)
    for compact in (compact_entities, compact_fact, compact_gold):
        compact(house)
    return count_layers(house)


def _check(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """fail unless the stored gold tables have their declared schemas"""
    return validate_gold(_open_lakehouse(spark, arguments))


def _copies(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """list the stored copies of every table"""
    return list_snapshots(spark, _open_lakehouse(spark, arguments).tables())


def _expire(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """list the folders that the newest copies don't need, for the storage's retention to remove"""
    unneeded = expire_snapshots(
        _open_lakehouse(spark, arguments).tables(), arguments.keep
    )
    return spark.createDataFrame(zip(unneeded), "folder string")


def _report(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """run a report on the stored gold tables"""
    return run_report(_open_lakehouse(spark, arguments), arguments.name)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """run one job on delivered tables; what it stores is temporary unless it is given a target"""
    job = JOBS[arguments.job]
    targets = {"landing": arguments.landing} if arguments.landing else {}
    accepted = inspect.signature(job).parameters.keys()
    if arguments.lakehouse or (arguments.root and "root" not in accepted):
        targets["house"] = _house(spark, arguments)
    elif arguments.root:
        targets["root"] = arguments.root
    if not targets.keys() <= accepted:
        raise SystemExit(f"{arguments.job} has no such target")
    return job(spark, arguments.data, **targets)

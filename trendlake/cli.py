"""Run the lake's jobs from a shell or a scheduler."""

import argparse
import json
import os
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators.cleaning import CleaningRules
from trendlake.plans import serving
from trendlake.plans.inventory import zone_inventory
from trendlake.plans.publishing import ProcessedZone, PublishFailed
from trendlake.plans.refresh import Refresh, StageNotReady
from trendlake.plans.zones import ENVIRONMENTS, Zones
from trendlake.session import session_builder
from trendlake.sources.archives import list_archives
from trendlake.sources.database import Database
from trendlake.sources.files import list_files
from trendlake.streaming.ingest import LiveRefresh

ENVIRONMENT_VARIABLE = "TRENDLAKE_ENVIRONMENT"
PASSWORD_VARIABLE = "TRENDLAKE_JDBC_PASSWORD"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a stage or table failed."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.environment.lower() not in ENVIRONMENTS:
        parser.error(f"the environment must be one of {', '.join(ENVIRONMENTS)}")
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    zones = Zones.of(spark, options.lake, options.environment)
    rules = CleaningRules(time_formats=tuple(options.time_format))
    database = _database(spark, options)
    staging_format = options.staging_format
    try:
        options.run(
            Refresh(spark, zones, database, rules, staging_format=staging_format),
            options,
        )
    except (FileNotFoundError, PublishFailed, StageNotReady) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trendlake", description=__doc__)
    parser.add_argument(
        "--lake", required=True, help="the folder that holds the environments"
    )
    parser.add_argument(
        "--environment",
        default=os.environ.get(ENVIRONMENT_VARIABLE, "dev"),
        help=f"dev, test or prod (default: ${ENVIRONMENT_VARIABLE}, or dev)",
    )
    parser.add_argument("--jdbc-url", help="a database to publish to, besides Parquet")
    parser.add_argument(
        "--jdbc-user", help=f"its user; the password is ${PASSWORD_VARIABLE}"
    )
    parser.add_argument(
        "--jdbc-driver", help="its JDBC class, if the address doesn't tell"
    )
    parser.add_argument(
        "--staging-format", choices=("parquet", "csv"), default="parquet"
    )
    parser.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="a further pattern for publish times",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command("refresh", _refresh)
    land_parser = add_command("land", _land)
    for subparser in (refresh_parser, land_parser):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--archives", help="a folder of ZIP deliveries")
        source_group.add_argument("--files", help="a folder of unpacked files")
    refresh_parser.add_argument(
        "--resume", action="store_true", help="skip what has finished"
    )
    add_command("clean", _clean)
    add_command("publish", _publish)
    add_command("ingest", _ingest).add_argument(
        "--every", metavar="INTERVAL", help="keep watching, as in '2 minutes'"
    )
    add_command("status", _status)
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")
    for subparser in (sql_parser, add_command("inventory", _inventory)):
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to show"
        )
    return parser


def _refresh(job: Refresh, options: argparse.Namespace) -> None:
    """Land, clean and publish."""
    try:
        job.run(_load_deliveries(job.spark, options), options.resume)
    finally:
        _status(job, options)


def _land(job: Refresh, options: argparse.Namespace) -> None:
    """Overwrite the raw zone with the delivered files."""
    job.land(_load_deliveries(job.spark, options))


def _clean(job: Refresh, options: argparse.Namespace) -> None:
    """Clean the raw data and overwrite the staging zone."""
    job.clean()


def _publish(job: Refresh, options: argparse.Namespace) -> None:
    """Rebuild the five published tables from the staging zone."""
    job.publish()


def _ingest(job: Refresh, options: argparse.Namespace) -> None:
    """Stage new and modified raw video files and update the five published tables."""
    if job.format_in_staging() != "parquet":
        raise StageNotReady("Can't ingest into a staging zone of CSV files.")
    live_job = LiveRefresh(job.spark, job.zones, job.database, job.rules)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = live_job.writer().option(
        "checkpointLocation", f"{job.zones.reports}/ingest_ticks"
    )
    writer.trigger(**trigger).start().awaitTermination()
    live_job.raise_if_unpublished()


def _status(job: Refresh, options: argparse.Namespace) -> None:
    """Show the status of the latest refresh."""
    print(json.dumps(job.status(), indent=2))


def _inventory(job: Refresh, options: argparse.Namespace) -> None:
    """List the contents of each zone."""
    inventory_df = zone_inventory(job.spark, job.zones, job.format_in_staging())
    inventory_df.orderBy("zone", "name").show(options.rows, truncate=False)


def _sql(job: Refresh, options: argparse.Namespace) -> None:
    """Run a SQL statement on the published tables, using the database if one is configured."""
    source = job.database or ProcessedZone(job.zones.processed)
    serving.ask(job.spark, source, options.statement).show(options.rows, truncate=False)


def _load_deliveries(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.archives:
        return list_archives(spark, options.archives)
    return list_files(spark, options.files)


def _database(spark: SparkSession, options: argparse.Namespace) -> Database | None:
    if not options.jdbc_url:
        return Database.from_session(spark)
    properties = {
        "user": options.jdbc_user,
        "password": os.environ.get(PASSWORD_VARIABLE),
        "driver": options.jdbc_driver,
    }
    return Database(
        options.jdbc_url, {name: value for name, value in properties.items() if value}
    )

"""The command line. Each stage is a command of its own, so a scheduler can run them as dependent tasks."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from rateflow.catalog import discover_queries
from rateflow.plans.backfill import backfill_folder
from rateflow.plans.bronze import ingest_bronze, verify_bronze
from rateflow.plans.extracts import write_extracts
from rateflow.plans.gold import update_gold
from rateflow.plans.medallion import run_medallion, verify_landing
from rateflow.plans.quarantine import (
    accepted_rows,
    quarantine_bad_files,
    reprocess_bad_rows,
)
from rateflow.plans.silver import upsert_silver_incremental
from rateflow.quality.gates import GateError
from rateflow.quality.landing import landing_inventory
from rateflow.session import build_session
from rateflow.sources.lakehouse import Lakehouse
from rateflow.sources.landing import list_landing
from rateflow.sources.tables import Layout
from rateflow.streaming import layers, monitors, values
from rateflow.streaming.ingest import replay_ingest

logger = logging.getLogger(__name__)

DISPLAY_TABLES = (
    "bronze",
    "silver",
    "backfilled",
    "gold",
    "refused_markets",
    "refused_requests",
    "quarantine",
)
STREAMING_JOBS = {
    "silver": layers.upsert_silver,
    "gold": layers.maintain_gold,
    "distinct-values": values.emit_distinct_values,
    "revision-alerts": values.alert_on_revisions,
    "ingest-health": monitors.track_ingest_health,
    "load-sessions": monitors.track_load_sessions,
    "series-pairing": monitors.track_series_pairing,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a gate failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rateflow").setLevel(logging.INFO)
    try:
        options.command(options)
    except GateError as failure:
        logger.error("Gate failed: %s", failure)
        return 1
    return 0


def run(options: Namespace) -> None:
    """Run bronze, silver and gold in order."""
    run_medallion(_create_lakehouse(options), options.strict)


def verify(options: Namespace) -> None:
    """Fail if a landed file holds no records or a market lacks a series."""
    verify_landing(_create_lakehouse(options))


def bronze(options: Namespace) -> None:
    """Append the files not yet read to the raw log."""
    ingest_bronze(_create_lakehouse(options))


def silver(options: Namespace) -> None:
    """Type the new raw rows and merge them into silver."""
    lake = _create_lakehouse(options)
    verify_bronze(lake.bronze.read())
    upsert_silver_incremental(lake, options.strict)


def gold(options: Namespace) -> None:
    """Rebuild the monthly table from silver."""
    update_gold(_create_lakehouse(options))


def backfill(options: Namespace) -> None:
    """Load a folder of older or revised files within a date range, and rebuild gold from the newest values."""
    backfill_folder(
        _create_lakehouse(options),
        options.name,
        options.folder,
        options.start,
        options.end,
    )


def replay(options: Namespace) -> None:
    """Read every landed file again, into the raw log of a new root."""
    lake = _create_lakehouse(options)
    replay_ingest(lake.landing, lake.bronze, lake.progress("bronze"))
    verify_bronze(lake.bronze.read())


def release(options: Namespace) -> None:
    """Set aside the files with bad dates, so that the next run accepts their markets again."""
    quarantine_bad_files(_create_lakehouse(options))


def repair(options: Namespace) -> None:
    """Merge the raw rows that are valid once their notation is repaired, and rebuild gold."""
    lake = _create_lakehouse(options)
    reprocess_bad_rows(lake, accepted_rows(lake))


def compact(options: Namespace) -> None:
    """Combine the small files that many runs have appended to the observation tables."""
    lake = _create_lakehouse(options)
    logger.info("Rewrote %d rows", lake.silver.compact() + lake.backfilled.compact())


def follow(options: Namespace) -> None:
    """Bring one streaming job up to date with the raw log."""
    lake = _create_lakehouse(options)
    job = STREAMING_JOBS[options.job]
    if job is monitors.track_ingest_health:
        job = partial(
            job,
            markets=(
                lake.spark.read.parquet(options.markets) if options.markets else None
            ),
        )
    job(lake)


def extract(options: Namespace) -> None:
    """Write requested date ranges of silver as files in the landing format."""
    lake = _create_lakehouse(options)
    requests = lake.spark.read.parquet(options.requests)
    write_extracts(requests, lake.silver.read(), options.folder, lake.refused_requests)


def inventory(options: Namespace) -> None:
    """List the landed files, those that the raw log has no rows from first."""
    lake = _create_lakehouse(options)
    files = landing_inventory(
        list_landing(lake.spark, lake.landing), lake.bronze.read()
    )
    files.orderBy(~files["is_pending"], "market_id", "file_path").show(
        options.rows, truncate=False
    )


def show(options: Namespace) -> None:
    """Print the first rows of a stored table."""
    getattr(_create_lakehouse(options), options.table).read().show(
        options.rows, truncate=False
    )


def query(options: Namespace) -> None:
    """Run a ready-made query."""
    result = discover_queries()[options.name](_create_session(options), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, function in sorted(discover_queries().items()):
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _create_session(options: Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _create_lakehouse(options: Namespace) -> Lakehouse:
    spark = _create_session(options)
    return Lakehouse(
        spark,
        options.root,
        paths={"landing": options.landing} if options.landing else {},
        history=spark.read.parquet(options.history) if options.history else None,
        layout=Layout(options.months_per_partition, options.market_buckets),
        namespace=options.namespace,
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> ArgumentParser:
    spark = ArgumentParser(add_help=False)
    spark.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    spark.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )

    lake = ArgumentParser(add_help=False, parents=[spark])
    lake.add_argument(
        "root", help="the folder that holds the tables and the saved progress"
    )
    lake.add_argument("--landing", help="the landing folder; by default ROOT/landing")
    lake.add_argument(
        "--history", help="an earlier raw log in Parquet, which bronze continues"
    )
    lake.add_argument(
        "--namespace",
        help="a namespace in Spark's catalog, in which every table gets its name",
    )
    lake.add_argument(
        "--months-per-partition",
        type=int,
        default=Layout.months,
        help="for tables not yet created",
    )
    lake.add_argument(
        "--market-buckets",
        type=int,
        default=Layout.market_buckets,
        help="for tables not yet created",
    )

    strict = ArgumentParser(add_help=False)
    strict.add_argument(
        "--strict",
        action="store_true",
        help="fail on a null date instead of refusing its market",
    )
    rows = ArgumentParser(add_help=False)
    rows.add_argument("--rows", type=int, default=20, help="how many rows to print")

    parser = ArgumentParser(
        prog="rateflow",
        description="Interest-rate and inflation time series on Apache Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, parents=parents
        )
        added.set_defaults(command=command)
        return added

    add(run, lake, strict)
    add(verify, lake)
    add(bronze, lake)
    add(silver, lake, strict)
    add(gold, lake)
    ranged = add(backfill, lake)
    ranged.add_argument(
        "folder", help="the files to load, laid out like the landing folder"
    )
    ranged.add_argument(
        "--name",
        required=True,
        help="repeating a backfill under its name logs nothing twice",
    )
    ranged.add_argument(
        "--start", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )
    ranged.add_argument(
        "--end", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )
    add(replay, lake)
    add(release, lake)
    add(repair, lake)
    add(compact, lake)
    streamed = add(follow, lake)
    streamed.add_argument("job", choices=STREAMING_JOBS)
    streamed.add_argument(
        "--markets",
        help="the register of markets in Parquet, which gives ingest-health its areas",
    )
    extracted = add(extract, lake)
    extracted.add_argument(
        "requests",
        help="a Parquet table of request_id, market_id, series, start_date and end_date",
    )
    extracted.add_argument("folder", help="where to write the files")
    add(inventory, lake, rows)
    add(show, lake, rows).add_argument("table", choices=DISPLAY_TABLES)
    named = add(query, spark, rows)
    named.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    named.add_argument(
        "data", help="a folder of input tables, or the root of an installation"
    )
    named.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    add(queries)
    return parser

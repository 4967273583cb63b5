"""Run Lakegate's jobs from the command line."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from lakegate.monitoring.history import read_commit_files, build_table_history
from lakegate.operators.cleaning import add_lineage
from lakegate.operators.conform import (
    apply_aliases,
    normalize_headers,
    resolve_canonical_columns,
    union_with_schema_evolution,
)
from lakegate.operators.gates import MAX_RATIO
from lakegate.plans import live, medallion, refresh
from lakegate.plans.current_orders import CurrentOrders
from lakegate.plans.daily_gold import IncrementalGold
from lakegate.plans.loads import SilverStore
from lakegate.plans.replay import replay_quarantine
from lakegate.plans.validation import ValidationJob
from lakegate.plans.withdrawal import withdraw_files
from lakegate.quality.checks import FAIL
from lakegate.queries import directory
from lakegate.session import build_session
from lakegate.sources.csv_file import read_csv
from lakegate.sources.datasets import read_stream
from lakegate.sources.generator import generate_orders, write_landing_files
from lakegate.sources.landing import list_folder
from lakegate.storage.batches import BatchTable
from lakegate.storage.tables import LAYERS, Warehouse, overwrite_table, read_table
from lakegate.storage.workspace import materialize
from lakegate.streaming import monitors, orders
from lakegate.streaming.landing import watch_folder

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]

QUERIES = directory.get_queries_by_name()
FILE_JOBS = {"validate": ValidationJob, "bronze": live.BronzeJob}
STREAMS = {
    "split": orders.stream_split,
    "silver": orders.stream_silver,
    "gold": orders.stream_gold,
    "checks": monitors.stream_checks,
    "run-status": monitors.stream_run_status,
}

ARGUMENTS = {
    "landing": {"help": "folder of landed files"},
    "input": {"help": "Parquet table"},
    "inputs": {
        "nargs": "*",
        "help": "Parquet tables or .csv files, stacked by name (default: the stored Bronze)",
    },
    "csv": {"help": "headered CSV file"},
    "output": {"help": "folder of the job's tables"},
    "table": {"help": "folder of the table to overwrite"},
    "layer": {"help": "folder of a table that grows by batches"},
    "files": {"nargs": "+", "help": "source files, by name"},
    "report": {"help": "JSON file to write"},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": f"one of: {', '.join(QUERIES)}",
    },
    "data_dir": {"help": "folder of the raw input tables"},
    "--save": {
        "metavar": "TABLE",
        "help": "overwrite this table with the result instead of printing it",
    },
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark setting",
    },
    "--as-of": {"type": datetime.fromisoformat, "help": "UTC time to take for now"},
    "--limit": {
        "type": float,
        "default": MAX_RATIO,
        "help": "greatest share of repeats or nulls in a file",
    },
    "--through": {"type": date.fromisoformat, "help": "last run day"},
    "--days-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of this many run days",
    },
    "--last-batch": {
        "type": int,
        "required": True,
        "help": "number of the last batch to compact",
    },
    "--cluster-by": {
        "nargs": "*",
        "default": [],
        "help": "columns to sort the compacted rows by",
    },
    "--compact-to": {
        "metavar": "TABLE",
        "help": "also start a new table there from the current rows",
    },
    "--columns": {
        "nargs": "*",
        "default": [],
        "help": "further columns of the drops to store as real columns",
    },
    "--start": {"type": date.fromisoformat},
    "--end": {"type": date.fromisoformat},
    "--job": {"choices": FILE_JOBS, "default": "validate"},
    "--every": {"help": "time between batches, such as '1 minute'"},
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of this many files",
    },
    "--gate": {
        "nargs": "*",
        "choices": LAYERS,
        "help": "layers that may fail the run (default: all)",
    },
    "--table-format": {"default": "parquet", "help": "storage format of the layers"},
    "--no-id-lists": {
        "action": "store_true",
        "help": "leave out Gold's id lists, which are costly on very busy days",
    },
    "--strict": {"action": "store_true", "help": "fail on an unreadable date"},
    "--fill": {"default": "age", "help": "column whose nulls take its mean"},
    "--single-file": {
        "action": "store_true",
        "help": "write one file; for small tables",
    },
    "--load-no": {
        "type": int,
        "required": True,
        "help": "number of the load; a retry uses the same",
    },
    "--rows": {"type": int, "default": 1000},
    "--pool": {
        "type": int,
        "help": "distinct orders to draw from (default: a fifth of the rows)",
    },
    "--seed": {"type": int, "default": 0},
    "--show": {"type": int, "default": 100, "help": "rows to print"},
    **{
        f"--{layer}": {
            "metavar": "PATH",
            "help": f"folder of {layer} (default: OUTPUT/{layer})",
        }
        for layer in LAYERS
    },
}

COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def command(name: str, *arg_names: str) -> Callable[[Command], Command]:
    """Register a function as a command that takes the named ``ARGUMENTS``."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, arg_names
        return handler

    return register


def _get_layer_paths(args: Arguments) -> dict[str, str]:
    return {layer: getattr(args, layer) or f"{args.output}/{layer}" for layer in LAYERS}


def _get_exit_code(report: dict) -> int:
    for layer in report["layers"]:
        print(f"{layer['layer']}: {layer['status']}, {layer['row_count']:,} rows")
    print(f"overall: {report['overall_status']}")
    return int(report["overall_status"] == FAIL)


def _read_orders(spark: SparkSession, path: str) -> DataFrame:
    if path.lower().endswith(".csv"):
        return apply_aliases(
            normalize_headers(read_csv(spark, path, with_lineage=True))
        )
    return read_table(spark, path)


@command("validate", "landing", "output", "--limit", "--table-format", "--as-of")
def validate(spark: SparkSession, args: Arguments) -> None:
    """Validate new files in a landing folder and append to Silver, Quarantine and the ledger."""
    job = ValidationJob(spark, args.output, args.limit, args.table_format)
    job.run_folder(args.landing, args.as_of)
    job.ledger().groupBy("disposition", "reason").count().orderBy(
        "disposition", "reason"
    ).show()


@command(
    "catch-up",
    "landing",
    "output",
    "--through",
    "--days-per-batch",
    "--limit",
    "--table-format",
    "--as-of",
    "--show",
)
def catch_up(spark: SparkSession, args: Arguments) -> None:
    """Backfill daily validation runs through a given date and record their status."""
    job = ValidationJob(spark, args.output, args.limit, args.table_format)
    job.catch_up(
        list_folder(spark, args.landing),
        args.through,
        args.as_of,
        days_per_batch=args.days_per_batch,
    )
    job.daily_runs().orderBy("run_day", ascending=False).show(args.show)


@command("watch", "landing", "output", "--job", "--every")
def watch(spark: SparkSession, args: Arguments) -> None:
    """Process files as they arrive in a landing folder; without --every, process the backlog and exit."""
    if args.every:
        watch_folder(
            spark, args.landing, FILE_JOBS[args.job], args.output, args.every
        ).awaitTermination()
    else:
        FILE_JOBS[args.job](spark, args.output).run(list_folder(spark, args.landing))


@command("ingest", "landing", "output", "--columns", "--as-of")
def ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest a landing folder into the live Bronze, live Silver, file issues and issue log tables."""
    tables = live.ingest_folder(
        spark, args.landing, args.output, args.as_of, args.columns
    )
    tables.read("issue_log").groupBy("reason").count().orderBy("reason").show(
        truncate=False
    )


@command("gold-from-raw", "landing", "table", "--no-id-lists")
def gold_from_raw(spark: SparkSession, args: Arguments) -> None:
    """Write daily order counts directly from a landing folder."""
    daily_counts_df = live.build_gold_from_folder(
        spark, args.landing, list_ids=not args.no_id_lists
    )
    overwrite_table(materialize(daily_counts_df), args.table)


@command("live-audit", "landing", "report", "--as-of")
def live_audit(spark: SparkSession, args: Arguments) -> int:
    """Run the live data quality checks on a landing folder; exit with 1 on FAIL."""
    return _get_exit_code(
        live.audit_folder(spark, args.landing, args.report, args.as_of)
    )


@command(
    "medallion",
    "inputs",
    "output",
    "--gate",
    "--no-id-lists",
    "--table-format",
    "--as-of",
)
def run_medallion(spark: SparkSession, args: Arguments) -> int:
    """Write and audit all five layers; exit with 1 on FAIL."""
    input_dfs = [
        add_lineage(_read_orders(spark, path), args.as_of) for path in args.inputs
    ]
    orders_df = union_with_schema_evolution(input_dfs) if input_dfs else None
    warehouse = Warehouse(spark, args.output, args.table_format)
    result = medallion.run_medallion(
        orders_df,
        warehouse,
        args.as_of,
        gating=args.gate,
        list_ids=not args.no_id_lists,
    )
    return _get_exit_code(result.report)


@command(
    "audit",
    "output",
    *(f"--{layer}" for layer in LAYERS),
    "--gate",
    "--table-format",
    "--as-of",
)
def audit(spark: SparkSession, args: Arguments) -> int:
    """Audit the stored layers and write the quality report; exit with 1 on FAIL."""
    path = f"{args.output}/{medallion.REPORT_NAME}"
    options = {"gating": args.gate, "table_format": args.table_format}
    return _get_exit_code(
        medallion.run_audit(
            spark, _get_layer_paths(args), path, args.as_of, **options
        ).report
    )


@command("replay", "output", "--table-format", "--as-of")
def replay(spark: SparkSession, args: Arguments) -> None:
    """Reprocess rows that were quarantined for having a date in MM/dd/yyyy format."""
    replayed_df = replay_quarantine(
        Warehouse(spark, args.output, args.table_format), args.as_of
    )
    replayed_df.groupBy("outcome").count().orderBy("outcome").show()


@command("withdraw", "output", "files", "--no-id-lists", "--table-format", "--as-of")
def withdraw(spark: SparkSession, args: Arguments) -> None:
    """Delete the given source files' rows from all stored layers and restore the orders they superseded."""
    files_df = spark.range(1).select(explode(lit(args.files)).alias("source_file"))
    warehouse = Warehouse(spark, args.output, args.table_format)
    withdraw_files(
        warehouse, files_df, args.as_of, list_ids=not args.no_id_lists
    ).groupBy("change").count().show()


@command("compact", "layer", "--last-batch", "--cluster-by", "--table-format")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files of a batch-appended layer and print the obsolete folders."""
    table = BatchTable(spark, args.layer, table_format=args.table_format)
    for folder in table.compact(args.last_batch, args.cluster_by):
        print(folder)


@command("append", "input", "output", "--load-no", "--as-of")
def append(spark: SparkSession, args: Arguments) -> None:
    """Append a load's new orders to Silver, and its incomplete rows to Quarantine."""
    SilverStore(spark, args.output).append(
        read_table(spark, args.input), args.load_no, args.as_of
    )


@command("merge", "input", "output", "--compact-to")
def merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert a load into the current orders table."""
    table = CurrentOrders(spark, args.output)
    table.merge(read_table(spark, args.input))
    if args.compact_to:
        table.compact(args.compact_to)


@command("gold-update", "input", "output", "--load-no")
def gold_update(spark: SparkSession, args: Arguments) -> None:
    """Resolve a load's id and date columns and apply it to daily Gold, rewriting only the affected months."""
    orders_df = resolve_canonical_columns(
        normalize_headers(read_table(spark, args.input))
    )
    IncrementalGold(spark, args.output).apply(orders_df, args.load_no)


@command("gold-range", "output", "--start", "--end", "--show")
def gold_range(spark: SparkSession, args: Arguments) -> None:
    """Print a date range from the daily Gold table maintained by gold-update."""
    IncrementalGold(spark, args.output).read(args.start, args.end).orderBy(
        "order_day"
    ).show(args.show)


@command("gold-refresh", "csv", "table", "--strict", "--table-format", "--as-of")
def gold_refresh(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the daily revenue table from a CSV file."""
    options = {
        "as_of": args.as_of,
        "strict": args.strict,
        "table_format": args.table_format,
    }
    refresh.refresh_gold_from_csv(spark, args.csv, args.table, **options)


@command("clean", "csv", "table", "--fill", "--single-file", "--as-of")
def clean(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate a CSV file, impute one column's nulls with its mean, and write the result."""
    refresh.clean_csv(
        spark,
        args.csv,
        args.table,
        fill=args.fill,
        as_of=args.as_of,
        single_file=args.single_file,
    )


@command("verify", "input", "--show")
def verify(spark: SparkSession, args: Arguments) -> None:
    """Read a stored table back and print its columns, row count and null counts."""
    refresh.describe_output(spark, args.input).show(args.show, truncate=False)


@command("history", "output", *(f"--{layer}" for layer in LAYERS), "--show")
def history(spark: SparkSession, args: Arguments) -> None:
    """Print the latest commits for layers that have a transaction log."""
    commits_df = build_table_history(read_commit_files(spark, _get_layer_paths(args)))
    commits_df.orderBy("committed_at", "version", ascending=False).show(
        args.show, truncate=False
    )


@command("generate", "landing", "--rows", "--pool", "--seed")
def generate(spark: SparkSession, args: Arguments) -> None:
    """Write a synthetic, duplicate-heavy order feed to a landing folder."""
    write_landing_files(
        generate_orders(spark, args.rows, args.pool, seed=args.seed), args.landing
    )


@command("stream", "stream", "input", "output", "--every", "--files-per-batch")
def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming query over a folder of Parquet files; without --every, process the backlog and exit."""
    stream_df = read_stream(
        spark, args.input, read_table(spark, args.input).schema, args.files_per_batch
    )
    STREAMS[args.stream](stream_df, args.output, args.every).awaitTermination()


@command("query", "query", "data_dir", "--save", "--show")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query over a folder of raw input tables."""
    print(QUERIES[args.query].__doc__)
    result_df = QUERIES[args.query](spark, args.data_dir)
    if args.save:
        overwrite_table(result_df, args.save)
    else:
        result_df.show(args.show)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, reusing the active Spark session if there is one, and return its exit code.

    The exit code is 1 for a failed audit, and 2 for a path that is missing or must not be overwritten.
    """
    parser = argparse.ArgumentParser(prog="lakegate", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in (*arg_names, "--conf"):
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakegate").setLevel(logging.INFO)
    spark_conf = dict(setting.partition("=")[::2] for setting in args.conf)
    spark = SparkSession.getActiveSession() or build_session(
        f"lakegate {args.command}", spark_conf
    )
    try:
        return COMMANDS[args.command][0](spark, args) or 0
    except (FileNotFoundError, FileExistsError) as error:
        print(f"lakegate {args.command}: {error}", file=sys.stderr)
        return 2

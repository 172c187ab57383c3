"""Security-operations analytics on Apache Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, replace
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from watchfloor.feeds import CASES, FEEDS
from watchfloor.operators import dashboard, extraction, records
from watchfloor.plans import (
    audit,
    build,
    exports,
    incremental,
    ingest,
    restatements,
    retention,
)
from watchfloor.plans.backfill import Months, backfill_months
from watchfloor.plans.warehouse import Warehouse
from watchfloor.queries.catalog import discover_queries
from watchfloor.rules import Rules
from watchfloor.session import create_session
from watchfloor.sources import readers, scratch
from watchfloor.sources.store import NothingPublished, TableStore
from watchfloor.streaming import jobs

_STREAMING_JOBS = {
    "land_records": jobs.land_records,
    "current_alerts": jobs.current_alerts,
    "alert_volume_hourly": jobs.alert_volume_hourly,
    "escalations": jobs.escalations,
    "unknown_hosts": jobs.unknown_hosts,
}
_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
_COMMON_FILTERS = ("first_month", "last_month", "tenants")
_DRILL_FILTERS = {
    "drill_alerts": (*_COMMON_FILTERS, "products"),
    "drill_incidents": _COMMON_FILTERS,
    "drill_runs": _COMMON_FILTERS,
    "drill_systems": (*_COMMON_FILTERS, "products"),
}


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(create_session(), args.warehouse)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def refresh(args: argparse.Namespace) -> None:
    """Load the feeds' exports and rebuild the analytics."""
    build.refresh_warehouse(
        create_session(),
        args.exports,
        args.warehouse,
        extracted_at=args.extracted_at,
        rules=Rules(tenant_scoped=args.tenant_scoped),
        run_id=args.run_id,
    )


def load(args: argparse.Namespace) -> None:
    """Replace the raw tables with the feeds' exports."""
    warehouse = _open_warehouse(args)
    exports = readers.read_exports(warehouse.spark, args.exports)
    ingest.reload_raw(warehouse, exports, args.extracted_at or datetime.now(UTC))


def rebuild(args: argparse.Namespace) -> None:
    """Rebuild the analytics from the stored raw tables."""
    rules = Rules(tenant_scoped=args.tenant_scoped)
    build.build_analytics(_open_warehouse(args), rules=rules, run_id=args.run_id)


def _refresh_and_report_restatements(
    warehouse: Warehouse, args: argparse.Namespace
) -> None:
    earlier = warehouse.analytics.current().number
    incremental.refresh_analytics(warehouse)
    if earlier:
        _write_or_show(restatements.get_restatements_since(warehouse, earlier), args)


def merge(args: argparse.Namespace) -> None:
    """Merge collector deliveries, update the analytics and list the KPI values that changed."""
    warehouse = _open_warehouse(args)
    ingest.merge_deliveries(
        warehouse, readers.read_deliveries(warehouse.spark, args.deliveries)
    )
    _refresh_and_report_restatements(warehouse, args)


def backfill(args: argparse.Namespace) -> None:
    """Reload some months from exports, update the analytics and list the changed KPI values."""
    warehouse = _open_warehouse(args)
    months = Months(args.first, args.last or args.first)
    feeds = [_FEEDS_BY_NAME[name] for name in args.feeds or _FEEDS_BY_NAME]
    offered = {
        it.name: readers.read_export(warehouse.spark, args.exports, it) for it in feeds
    }
    backfill_months(warehouse, offered, months, args.extracted_at or datetime.now(UTC))
    _refresh_and_report_restatements(warehouse, args)


def check(args: argparse.Namespace) -> int:
    """Run all data checks. The exit status is 1 if one that must be zero has findings."""
    findings = audit.quality_summary(_open_warehouse(args).tables()).collect()
    for kind, name, count, _ in findings:
        print(f"{kind:<16}{name:<28}{count}")
    return int(any(row.must_be_zero and row.findings for row in findings))


def sql(args: argparse.Namespace) -> None:
    """Run a SQL query over the published fact and rollup tables."""
    warehouse = _open_warehouse(args)
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(args.statement), args)


def stream(args: argparse.Namespace) -> None:
    """Run a streaming job over the files that collectors drop in a folder."""
    spark = create_session()
    inputs = {}
    if args.job == "unknown_hosts":
        if args.warehouse is None:
            raise SystemExit("unknown_hosts needs --warehouse for the inventory")
        inputs["systems"] = _open_warehouse(args).analytics.published()["stg_systems"]
    deliveries = readers.stream_deliveries(spark, args.deliveries, args.files_per_batch)
    _STREAMING_JOBS[args.job](
        deliveries, args.root, every=args.every, **inputs
    ).awaitTermination()


def unused(args: argparse.Namespace) -> None:
    """List the table folders that a warehouse or stream no longer needs. Nothing is deleted."""
    spark = create_session()
    for tables in (Warehouse(spark, args.root), TableStore(spark, args.root)):
        for folder in tables.unused_folders(args.keep):
            print(folder)


def archive(args: argparse.Namespace) -> None:
    """Move the raw records from before a time to the archive, unless a live case needs them."""
    retention.archive_expired(_open_warehouse(args), args.before)


def offboard(args: argparse.Namespace) -> None:
    """Hand a tenant its records, remove it, and list the old folders that you must then delete."""
    outcome = retention.offboard_tenant(
        _open_warehouse(args), args.tenant, args.handover
    )
    for folder in outcome.left_to_delete:
        print(folder)


def lookup(args: argparse.Namespace) -> None:
    """Show the latest raw records with some ids."""
    raw = _open_warehouse(args).raw.published()
    _write_or_show(
        records.lookup_payloads(raw, {_FEEDS_BY_NAME[args.feed]: args.ids}), args
    )


def extract(args: argparse.Namespace) -> None:
    """Read the values at some dotted paths from every payload of a feed."""
    raw = _open_warehouse(args).raw.published()
    _write_or_show(
        extraction.extract_payload_values(raw, {_FEEDS_BY_NAME[args.feed]: args.paths}),
        args,
    )


def evidence(args: argparse.Namespace) -> None:
    """Export the raw records behind some incidents, with a folder per tenant."""
    warehouse = _open_warehouse(args)
    ids = warehouse.spark.read.text(args.cases).toDF(CASES.id_column)
    for name, count in asdict(exports.export_evidence(warehouse, ids, args.to)).items():
        print(f"{name:<20}{count}")


def changes(args: argparse.Namespace) -> None:
    """Export the rows of the facts and rollups that have changed since an earlier release."""
    warehouse = _open_warehouse(args)
    since = args.since or warehouse.analytics.published().number - 1
    for name, counts in (
        exports.export_changes(warehouse, args.to, since).notes["counts"].items()
    ):
        print(
            f"{name:<33}"
            + ", ".join(f"{count} {kind}" for kind, count in counts.items())
        )


def _month(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m").replace(tzinfo=UTC)


def _build_filter_kwargs(
    function: Callable, args: argparse.Namespace
) -> dict[str, Any]:
    """The keyword arguments that put the command line's filters in place of a query's own."""
    names = [field.name for field in fields(dashboard.Filters)]
    given = {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }
    parameter = inspect.signature(function).parameters.get("filters")
    if parameter is not None and parameter.kind is not parameter.VAR_KEYWORD:
        return {"filters": replace(parameter.default, **given)}
    if unsupported := [
        name for name in given if name not in _DRILL_FILTERS.get(args.name, ())
    ]:
        raise SystemExit(f"{args.name} can't be filtered by {', '.join(unsupported)}")
    if first := given.pop("first_month", None):
        given["start"] = first
    if last := given.pop("last_month", None):
        given["end"] = (last + timedelta(days=31)).replace(day=1)
    return given


def query(args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of raw tables or over a warehouse."""
    function = discover_queries()[args.name]
    arguments = _build_filter_kwargs(function, args)
    _write_or_show(function(create_session(), args.data, **arguments), args)


def queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in discover_queries().items():
        print(f"{name:<33}{inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--warehouse": {"required": True, "help": "the warehouse's root folder"},
        "--exports": {"required": True, "help": "the folder with one export per feed"},
        "--deliveries": {
            "required": True,
            "help": "Parquet files of collector deliveries",
        },
        "--data": {"required": True, "help": "a folder of raw tables, or a warehouse"},
        "--extracted-at": {
            "type": datetime.fromisoformat,
            "help": "ISO time; by default now",
        },
        "--run-id": {"help": "give the same id again to resume a stopped run"},
        "--tenant-scoped": {
            "action": "store_true",
            "help": "never match across tenants",
        },
        "--output": {"help": "write the result to this new Parquet folder"},
        "--rows": {
            "type": int,
            "default": 50,
            "help": "rows to print when there is no --output",
        },
        "--root": {
            "required": True,
            "help": "the folder for the job's tables and progress",
        },
        "--every": {"help": "keep running at this interval, such as '1 minute'"},
        "--files-per-batch": {"type": int, "help": "the most files to take at a time"},
        "--keep": {
            "type": int,
            "default": 2,
            "help": "the releases that must stay readable",
        },
        "--before": {
            "type": datetime.fromisoformat,
            "required": True,
            "help": "ISO time",
        },
        "--handover": {"required": True, "help": "the folder for the tenant's records"},
        "--to": {"required": True, "help": "the export's folder"},
        "--cases": {
            "required": True,
            "help": "text files with one case id in each line",
        },
        "--since": {
            "type": int,
            "help": "the earlier release; by default the one before the last",
        },
        "--first-month": {
            "type": _month,
            "help": "filter a dashboard query, such as 2024-04",
        },
        "--last-month": {"type": _month, "help": "the last month to include"},
    }
    parser = argparse.ArgumentParser(prog="watchfloor", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *flags: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for flag in flags:
            added.add_argument(flag, **options[flag])
        return added

    command(
        refresh,
        "--exports",
        "--warehouse",
        "--extracted-at",
        "--run-id",
        "--tenant-scoped",
    )
    command(load, "--exports", "--warehouse", "--extracted-at")
    command(rebuild, "--warehouse", "--run-id", "--tenant-scoped")
    command(merge, "--deliveries", "--warehouse", "--output", "--rows")
    months = command(
        backfill, "--exports", "--warehouse", "--extracted-at", "--output", "--rows"
    )
    months.add_argument(
        "first", type=_month, help="the first month to reload, such as 2024-11"
    )
    months.add_argument(
        "last", type=_month, nargs="?", help="the last one; by default the same"
    )
    months.add_argument(
        "--feed",
        action="append",
        dest="feeds",
        choices=_FEEDS_BY_NAME,
        help="repeatable",
    )
    command(check, "--warehouse")
    command(sql, "--warehouse", "--output", "--rows").add_argument("statement")
    streaming = command(
        stream, "--deliveries", "--root", "--every", "--files-per-batch"
    )
    streaming.add_argument("job", choices=_STREAMING_JOBS)
    streaming.add_argument(
        "--warehouse", help="where unknown_hosts finds the inventory"
    )
    command(unused, "--keep").add_argument(
        "root", help="a warehouse's or a stream's folder"
    )
    command(archive, "--warehouse", "--before")
    command(offboard, "--warehouse", "--handover").add_argument("tenant")
    for run, wanted in ((lookup, "ids"), (extract, "paths")):
        of_feed = command(run, "--warehouse", "--output", "--rows")
        of_feed.add_argument("feed", choices=_FEEDS_BY_NAME)
        of_feed.add_argument(wanted, nargs="+")
    command(evidence, "--warehouse", "--cases", "--to")
    command(changes, "--warehouse", "--since", "--to")
    named = command(
        query, "--data", "--output", "--rows", "--first-month", "--last-month"
    )
    for choice in ("tenant", "product", "analyst", "shift"):
        named.add_argument(
            f"--{choice}", action="append", dest=f"{choice}s", help="repeatable"
        )
    named.add_argument("name", choices=discover_queries(), metavar="name")
    command(queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("watchfloor").setLevel(logging.INFO)
    try:
        with scratch.tidying_up():
            return args.run(args) or 0
    except (
        ingest.LoadRejected,
        NothingPublished,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        print(error, file=sys.stderr)
        return 1

"""Import pull requests and teams, and publish lead time and deploy frequency."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shipmeter import nightly, recovery
from shipmeter.errors import LoadError
from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.ingest import changes, promotion, pull_requests, renames, teams
from shipmeter.ingest.catch_up import DayReport, catch_up
from shipmeter.ingest.register import PageRegister
from shipmeter.marts import publish
from shipmeter.marts.stored import TEAM_BUCKETS
from shipmeter.operators.teams import teams_to_show
from shipmeter.periods import Period, to_instant, utc_today
from shipmeter.plans import all_plans
from shipmeter.plans.snapshot import CATALOG_PREFIX
from shipmeter.schemas import IMPORT_RUNS, SEARCH_PAGES, TEAM_PAGES
from shipmeter.session import build_session
from shipmeter.sources import change_feed, ndjson, pages
from shipmeter.sources.archives import DELIVERY, Archive, PageDeliveries, PageFiles
from shipmeter.sources.fact_table import FactTable
from shipmeter.sources.key_index import FILE_ROWS
from shipmeter.sources.tables import Table, open_database, unique_folder_name
from shipmeter.streaming.batches import BATCH_BYTES
from shipmeter.streaming.pull_requests import stream_pull_requests

log = logging.getLogger(__name__)


def _import_pull_requests(spark: SparkSession, args: Namespace) -> None:
    """Reload pull requests merged in a time range (default: yesterday) from saved search pages."""
    report = pull_requests.import_pull_requests(
        _open_archive(spark, args),
        _facts(spark, args),
        start=args.start,
        end=args.end,
        organisation=args.organisation,
        reindex=args.reindex,
        strict=not args.lenient,
    )
    print(report)
    if args.reindex:
        print(promotion.inspect_rebuild(_facts(spark, args)))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a time range in weekly batches, newest first."""
    report = pull_requests.backfill_pull_requests(
        _open_archive(spark, args),
        _facts(spark, args),
        start=args.start,
        end=args.end,
        organisation=args.organisation,
        resume_key=args.resume_key,
        strict=not args.lenient,
    )
    print(report)


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Reload the days in a time range that are fully archived and have new data."""
    period = Period.of(args.start, args.end)
    _print_day_reports(
        catch_up(
            _open_archive(spark, args), _facts(spark, args), period, args.organisation
        )
    )


def _print_day_reports(reports: Sequence[DayReport]) -> None:
    for report in reports:
        print(report.date, report.outcome, f"{report.covered_share:.1%}", sep="\t")


def _inventory(spark: SparkSession, args: Namespace) -> None:
    """Show the contents and merge dates of each search page delivery."""
    archive = PageDeliveries(spark, args.search_pages, args.bare)
    _present(
        PageRegister(_facts(spark, args)).inventory(archive).orderBy(DELIVERY), args
    )


def _cluster(spark: SparkSession, args: Namespace) -> None:
    """Put the pull requests in order of repository, so that reading a few skips the others."""
    clustered_partitions = _facts(spark, args).cluster(
        Period.of(*args.range) if args.range else None
    )
    print(f"{len(clustered_partitions)} partitions were put in order")


def _promote(spark: SparkSession, args: Namespace) -> None:
    """Promote the rebuild staged by --reindex, unless too many live ids would be lost."""
    period = Period.of(*args.range) if args.range else None
    report = promotion.promote_rebuild(
        _facts(spark, args), period, args.max_lost_share, args.force
    )
    print(report)
    if report.outcome == "refused":
        raise LoadError(
            f"{report.lost_share:.1%} of the live ids would be lost; see --force"
        )


def _undo_promotion(spark: SparkSession, args: Namespace) -> None:
    """Roll back the last promotion, restoring the rows it replaced."""
    if not promotion.undo_promotion(_facts(spark, args)):
        print("there is no promotion to undo")


def _stream_pages(spark: SparkSession, args: Namespace) -> None:
    """Upsert the search pages that have arrived since the last run."""
    page_stream = pages.stream_page_files(
        spark, args.search_pages, SEARCH_PAGES, args.batch_bytes
    )
    stream_pull_requests(
        page_stream, _facts(spark, args), args.checkpoint, args.file_rows
    )


def _delete_range(spark: SparkSession, args: Namespace) -> None:
    """Remove the pull requests merged in a range."""
    _submit_change(spark, args, changes.Delete(Period.of(args.start, args.end)))


def _replace_range(spark: SparkSession, args: Namespace) -> None:
    """Swap the pull requests merged in a range for those in a folder of Parquet files."""
    period = Period.of(args.start, args.end)
    _submit_change(spark, args, changes.Reload(spark.read.parquet(args.folder), period))


def _submit_change(
    spark: SparkSession,
    args: Namespace,
    change: changes.Load | changes.Delete | changes.Reload,
) -> None:
    change_id = args.change_id or unique_folder_name()
    log.info("should this stop, run it again with --change-id %s", change_id)
    result = changes.apply_change(change_id, change, _facts(spark, args))
    if result.rejected_files is not None:
        result.rejected_files.drop("line").show(truncate=False)
    print(result)


def _apply_renames(spark: SparkSession, args: Namespace) -> None:
    """Give repositories the names under which the staged rebuild has their pull requests."""
    table = _facts(spark, args)
    renames.apply_repository_renames(table, table.staging().read()).show(truncate=False)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Append newline-delimited JSON files to the pull requests, and show the rejected ones."""
    _submit_change(
        spark,
        args,
        changes.Load(ndjson.read_load_files(spark, args.folder), new_fields=True),
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the pull requests to a new folder as newline-delimited JSON."""
    table = _facts(spark, args)
    df = (
        change_feed.read_at_version(table, args.version)
        if args.version
        else table.read()
    )
    ndjson.write_ndjson(df, args.folder)


def _import_teams(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the teams table with the latest complete listing and show failed listings."""
    team_pages = _read_team_pages(spark, args)
    report = teams.import_teams(team_pages, Table(spark, f"{args.database}.teams"))
    report.failed_listings.show()
    if report.loaded is None:
        raise LoadError("there is no complete listing; the teams are kept")


def _show_teams(spark: SparkSession, args: Namespace) -> None:
    """Set the teams that the marts report on."""
    Table(spark, f"{args.database}.teams_to_show").replace(
        teams_to_show(spark, args.names)
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Run a full rebuild of the bridge table and the five marts."""
    settings = args.today, _rule(args), args.team_buckets
    publish.publish_marts(spark, args.database, args.mart_database, *settings)
    publish.describe_outputs(spark, args.mart_database).show(truncate=False)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the marts for the days and teams that changed since the last build."""
    settings = args.today, _rule(args), args.team_buckets
    publish.update_marts(spark, args.database, args.mart_database, *settings)


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Replay the logged imports, fill gaps from load files, import teams, publish and export."""
    archives = recovery.Archives(
        pages.read_page_files(spark, args.import_runs, IMPORT_RUNS),
        pages.read_page_files(spark, args.search_pages, SEARCH_PAGES),
        ndjson.read_load_files(spark, args.load_files),
        pages.read_page_files(spark, args.team_pages, TEAM_PAGES),
    )
    report = recovery.recover_warehouse(
        archives,
        args.database,
        args.mart_database,
        args.exports,
        organisation=args.organisation,
        today=args.today,
        rule=_rule(args),
        grain=args.grain,
        team_buckets=args.team_buckets,
    )
    for skipped_inputs in (
        report.skipped_runs,
        report.rejected_files.drop("line"),
        report.failed_listings,
    ):
        skipped_inputs.show(truncate=False)
    print(report.export_folder)


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Import the teams and the latest merges, then update the marts."""
    nightly.nightly_refresh(
        _open_archive(spark, args),
        _read_team_pages(spark, args),
        args.database,
        args.mart_database,
        start=args.start,
        organisation=args.organisation,
        today=args.today,
        rule=_rule(args),
        grain=args.grain,
        team_buckets=args.team_buckets,
        strict=not args.lenient,
    )


def _run_daily_update(spark: SparkSession, args: Namespace) -> None:
    """Import yesterday's merges and refresh the marts up to today, even if the import fails."""
    report = nightly.run_nightly_refresh(
        _open_archive(spark, args),
        args.database,
        args.mart_database,
        organisation=args.organisation,
        today=args.today,
        rule=_rule(args),
        strict=not args.lenient,
        look_back=args.look_back,
    )
    print(report.found)
    _print_day_reports(report.earlier_days)
    if not report.import_ok:
        raise LoadError(
            f"the marts are current, but the import failed: {report.failure}"
        )


def _history(spark: SparkSession, args: Namespace) -> None:
    """List the latest changes to a table."""
    for version in islice(Table(spark, args.table).history(), args.limit):
        change = version.change
        print(
            version.number,
            version.committed_at,
            change.operation,
            change.id or "",
            sep="\t",
        )


def _changes(spark: SparkSession, args: Namespace) -> None:
    """Show the pull requests that were added, removed or edited since a version of the table."""
    _present(change_feed.changed_pull_requests(_facts(spark, args), args.version), args)


def _retired_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a table no longer uses."""
    for folder in Table(spark, args.table).retired_folders():
        print(folder)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a job or report against a snapshot folder or database without modifying the source."""
    plan = all_plans()[args.plan]
    _, _, *setting_names = inspect.signature(plan).parameters
    source = f"{CATALOG_PREFIX}{args.source}" if args.catalog else args.source
    _present(
        plan(
            spark,
            source,
            **{name: _resolve_setting(args, name) for name in setting_names},
        ),
        args,
    )


def _present(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _resolve_setting(args: Namespace, name: str) -> object:
    """Resolve a plan parameter, overriding its default, which only suits the sample data."""
    match name:
        case "today":
            return args.today or utc_today()
        case "rule":
            return DEFAULT_RULE
        case "period":
            if not (args.start and args.end):
                raise ValueError(f"{args.plan} needs --start and --end")
            return Period.of(args.start, args.end)
        case "deleted":
            if not args.range:
                raise ValueError(f"{args.plan} needs the --range to delete")
            return Period.of(*args.range)
        case "cut" | "first_week" | "origin":
            if not args.start:
                raise ValueError(
                    f"{args.plan} needs --start for its {name.replace('_', ' ')}"
                )
            return args.start.date()
    return getattr(args, name)


def _prepare_databases(spark: SparkSession, args: Namespace) -> None:
    databases = {
        getattr(args, setting)
        for setting in ("database", "mart_database")
        if setting in args
    }
    if "table" in args and "." in args.table:
        databases.add(args.table.partition(".")[0])
    if "catalog" in args and args.catalog:
        databases.add(args.source)
    for database in sorted(databases):
        open_database(spark, database)


def _open_archive(spark: SparkSession, args: Namespace) -> Archive:
    if args.bare:
        log.warning("bare responses do not show which range a failed request was for")
    return (PageDeliveries if args.deliveries else PageFiles)(
        spark, args.search_pages, args.bare
    )


def _read_team_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.bare:
        return pages.read_bare_responses(spark, args.team_pages)
    return pages.read_page_files(spark, args.team_pages, TEAM_PAGES)


def _facts(spark: SparkSession, args: Namespace) -> FactTable:
    return FactTable(spark, f"{args.database}.pull_requests", args.grain)


def _rule(args: Namespace) -> ReleaseRule:
    return ReleaseRule(
        tuple(args.trunk), tuple(args.release_prefix), tuple(args.release_label)
    )


_ARGUMENTS = {
    "search_pages": {"help": "folder of saved search pages"},
    "team_pages": {"help": "folder of saved team pages"},
    "checkpoint": {"help": "shared folder in which the stream keeps its progress"},
    "import_runs": {"help": "folder of JSON files with one logged run per line"},
    "load_files": {"help": "folder of newline-delimited JSON files"},
    "exports": {"help": "folder in which a new export is made"},
    "folder": {},
    "source": {"help": "snapshot folder, or with --catalog the name of a database"},
    "start": {"type": to_instant, "help": "ISO-8601 date or instant, included"},
    "end": {"type": to_instant, "help": "ISO-8601 date or instant, included"},
    "names": {"nargs": "+", "metavar": "team"},
    "table": {"help": "as database.table"},
    "version": {"type": int, "help": "as the history command numbers it"},
    "plan": {
        "choices": sorted(all_plans()),
        "metavar": "plan",
        "help": "one of %(choices)s",
    },
    "--database": {
        "default": "source",
        "help": "of the source tables (default: %(default)s)",
    },
    "--mart-database": {
        "default": "mart",
        "help": "of the marts (default: %(default)s)",
    },
    "--grain": {
        "choices": ("day", "month"),
        "default": "day",
        "help": "of a new fact table",
    },
    "--bare": {
        "action": "store_true",
        "help": "page files hold only responses, one per line",
    },
    "--deliveries": {
        "action": "store_true",
        "help": "each finished sub-folder is one delivery",
    },
    "--lenient": {
        "action": "store_true",
        "help": "load even if failed searches leave a gap",
    },
    "--catalog": {"action": "store_true", "help": "read the tables of a database"},
    "--organisation": {"help": "load only this owner's repositories"},
    "--start": {"type": to_instant, "help": "default: one day before the end"},
    "--end": {"type": to_instant, "help": "default: today's midnight in UTC"},
    "--reindex": {
        "action": "store_true",
        "help": "rebuild in the staging table instead",
    },
    "--range": {"nargs": 2, "type": to_instant, "metavar": ("START", "END")},
    "--max-lost-share": {
        "type": float,
        "default": promotion.MAX_LOST_SHARE,
        "help": "of live ids",
    },
    "--force": {"action": "store_true", "help": "promote whatever is lost"},
    "--change-id": {"help": "do nothing if a change with this id was applied before"},
    "--team-buckets": {
        "type": int,
        "default": TEAM_BUCKETS,
        "help": "of new team marts",
    },
    "--version": {
        "type": int,
        "help": "an earlier one, as the history command numbers it",
    },
    "--limit": {"type": int, "default": 20, "help": "default: %(default)s"},
    "--look-back": {
        "type": int,
        "default": 0,
        "help": "catch up on so many days before yesterday",
    },
    "--resume-key": {
        "help": "skip the weeks that an earlier run with this key finished"
    },
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "of one batch of a stream",
    },
    "--file-rows": {
        "type": int,
        "default": FILE_ROWS,
        "help": "in one file of a stream's index",
    },
    "--today": {"type": date.fromisoformat, "help": "default: the current UTC date"},
    "--trunk": {"nargs": "+", "default": DEFAULT_RULE.branches, "metavar": "BRANCH"},
    "--release-prefix": {
        "nargs": "*",
        "default": DEFAULT_RULE.title_prefixes,
        "metavar": "TEXT",
    },
    "--release-label": {
        "nargs": "*",
        "default": DEFAULT_RULE.labels,
        "metavar": "LABEL",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}

_FACT_TABLE_ARGS = ("--database", "--grain")
_PAGE_ARGS = ("--bare", "--deliveries", "--lenient", "--organisation")
_IMPORT_ARGS = (*_FACT_TABLE_ARGS, *_PAGE_ARGS)
_MART_REFRESH_ARGS = (
    "--mart-database",
    "--today",
    "--trunk",
    "--release-prefix",
    "--release-label",
)
_MART_ARGS = (*_MART_REFRESH_ARGS, "--team-buckets")
_CHANGE_ARGS = (*_FACT_TABLE_ARGS, "--change-id")
_PROMOTION_ARGS = ("--range", "--max-lost-share")
_STREAM_ARGS = ("--batch-bytes", "--file-rows")
_ARCHIVE_ARGS = ("import_runs", "search_pages", "load_files", "team_pages")
_LAYOUT_ARGS = ("--grain", "--team-buckets", *_STREAM_ARGS)
_SETTING_ARGS = (
    "--today",
    "--organisation",
    "--start",
    "--end",
    *_PROMOTION_ARGS,
    *_LAYOUT_ARGS,
)

_COMMANDS = {
    "import-pull-requests": (
        _import_pull_requests,
        ("search_pages", *_IMPORT_ARGS, "--start", "--end", "--reindex"),
    ),
    "backfill": (
        _backfill,
        ("search_pages", "start", "end", *_IMPORT_ARGS, "--resume-key"),
    ),
    "catch-up": (
        _catch_up,
        (
            "search_pages",
            "start",
            "end",
            *_FACT_TABLE_ARGS,
            "--bare",
            "--deliveries",
            "--organisation",
        ),
    ),
    "inventory": (
        _inventory,
        ("search_pages", *_FACT_TABLE_ARGS, "--bare", "--output"),
    ),
    "cluster": (_cluster, (*_FACT_TABLE_ARGS, "--range")),
    "promote": (_promote, (*_FACT_TABLE_ARGS, *_PROMOTION_ARGS, "--force")),
    "undo-promotion": (_undo_promotion, _FACT_TABLE_ARGS),
    "stream-pages": (
        _stream_pages,
        ("search_pages", "checkpoint", *_FACT_TABLE_ARGS, *_STREAM_ARGS),
    ),
    "delete-range": (_delete_range, ("start", "end", *_CHANGE_ARGS)),
    "replace-range": (_replace_range, ("folder", "start", "end", *_CHANGE_ARGS)),
    "apply-renames": (_apply_renames, _FACT_TABLE_ARGS),
    "load": (_load, ("folder", *_CHANGE_ARGS)),
    "export": (_export, ("folder", *_FACT_TABLE_ARGS, "--version")),
    "import-teams": (_import_teams, ("team_pages", "--database", "--bare")),
    "show-teams": (_show_teams, ("names", "--database")),
    "publish": (_publish, ("--database", *_MART_ARGS)),
    "refresh": (_refresh, ("--database", *_MART_ARGS)),
    "recover": (
        _recover,
        (*_ARCHIVE_ARGS, "exports", *_FACT_TABLE_ARGS, "--organisation", *_MART_ARGS),
    ),
    "nightly": (
        _nightly,
        ("search_pages", "team_pages", *_IMPORT_ARGS, "--start", *_MART_ARGS),
    ),
    "keep-current": (
        _run_daily_update,
        ("search_pages", "--database", *_PAGE_ARGS, *_MART_REFRESH_ARGS, "--look-back"),
    ),
    "history": (_history, ("table", "--limit")),
    "changes": (_changes, ("version", *_FACT_TABLE_ARGS, "--output")),
    "retired-folders": (_retired_folders, ("table",)),
    "run": (_run, ("plan", "source", "--catalog", *_SETTING_ARGS, "--output")),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = ArgumentParser(prog="shipmeter", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if the input is missing or rejected, else 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shipmeter").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    _prepare_databases(spark, args)
    try:
        args.action(spark, args)
    except (AnalysisException, LoadError, ValueError) as error:
        print(f"shipmeter: {error}", file=sys.stderr)
        return 1
    return 0

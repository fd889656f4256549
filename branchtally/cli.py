"""Run warehouse jobs from a shell or a scheduler. The exit status is 1 if a step or a check fails."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from branchtally.clock import load_stamp
from branchtally.jobs import current_state, incremental
from branchtally.jobs.backfill import backfill_mart
from branchtally.jobs.build import build, count_model_rows, open_warehouse
from branchtally.jobs.ingest import (
    adopt_landing,
    copy_landing,
    ingest,
    land_database_table,
)
from branchtally.jobs.loan_book import register_loan_book, statements, store_loan_book
from branchtally.jobs.model_catalog import list_model_columns, register_models
from branchtally.jobs.policy_extract import merge_extract
from branchtally.jobs.quarantine import (
    QUARANTINES,
    get_row_destinations,
    ingest_screened,
)
from branchtally.jobs.refresh import Refresh, publish
from branchtally.jobs.steps import FAILED, SKIPPED, RunReport
from branchtally.jobs.versioned_landing import land_load, read_table, register_table
from branchtally.operators.checks import ChecksFailed, require_passed
from branchtally.plans.warehouse import MART, TableCatalog, Warehouse
from branchtally.quality import contracts, differences, suites
from branchtally.quality.check_files import run_check_files
from branchtally.registry import named_queries
from branchtally.serving.declarations import ViewConfig
from branchtally.serving.metric_files import evaluate_from_files
from branchtally.serving.metrics import MetricRequest, evaluate_metrics
from branchtally.serving.views import reconcile_totals
from branchtally.session import build_session
from branchtally.sources import schemas
from branchtally.sources.contract_files import Contract
from branchtally.sources.database import DEFAULT_READERS, Database, DatabaseTables
from branchtally.sources.files import ParquetTableSource
from branchtally.sources.scratch import stash
from branchtally.sources.store import StoreSnapshot, TableStore
from branchtally.streaming.audit import FeedAudit
from branchtally.streaming.catalog import STREAM_JOBS
from branchtally.streaming.live_mart import LiveMart
from branchtally.streaming.progress import ProgressLog

log = logging.getLogger("branchtally")

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame | None]

# Each system's connection is read from the environment variables <prefix>_URL, _USER and _PASSWORD.
CONNECTION_PREFIXES = {schemas.LENDING: "LENDING_DB", schemas.INSURANCE: "INSURANCE_DB"}

OPTIONS = {
    "--landing": {
        "required": True,
        "help": "the landing store; commands that only read it also take a plain folder",
    },
    "--warehouse": {"required": True, "help": "the store of built models"},
    "--store": {
        "required": True,
        "help": "the store that this job keeps its tables in",
    },
    "--tables": {
        "required": True,
        "help": "a folder of <table>.parquet files or directories",
    },
    "--sources": {
        "help": "a folder of operational tables; without it they are read from the two databases"
    },
    "--logical-date": {
        "type": load_stamp,
        "default": "",
        "help": "yyyy-MM-dd or an ISO instant; default: now",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the day that the calendar is centred on",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild staged loans, and match people in all snapshots again",
    },
    "--keep-unchanged": {
        "action": "store_true",
        "help": "write only those months of the facts that have changed",
    },
    "--warn-on-source-tests": {
        "action": "store_true",
        "help": "go on although source tests fail",
    },
    "--database": {
        "help": "the catalog database of the serving views; without it they last for this session"
    },
    "--readers": {
        "type": int,
        "default": DEFAULT_READERS,
        "help": "parallel connections per database table",
    },
    "--connection": {
        "required": True,
        "help": "the prefix of the _URL, _USER and _PASSWORD environment variables",
    },
    "--columns": {
        "nargs": "+",
        "required": True,
        "help": "the columns to read, the integer id first",
    },
    "--by": {
        "nargs": "+",
        "default": [],
        "help": "attributes such as loan_status or branch__city",
    },
    "--grain": {"help": "day, week, month, quarter or year"},
    "--where": {
        "nargs": "+",
        "action": "append",
        "default": [],
        "help": "an attribute, then the values to keep",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "help": "leave out everything before this day",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "help": "leave out everything after this day",
    },
    "--interval": {
        "help": "keep running with this trigger, such as '1 minute'; default: stop at the feed's end"
    },
    "--max-files": {"type": int, "help": "files per micro-batch"},
    "--built": {
        "dest": "warehouse",
        "help": "the store of built models; without it they are computed from landing",
    },
    "--files": {
        "nargs": "+",
        "required": True,
        "help": "the YAML files that declare the checks, metrics or contracts",
    },
    "--stamp": {
        "type": load_stamp,
        "help": "set loaded_at to this logical date; default: keep the load's own",
    },
    "--version": {
        "help": "read the table as it was under this contract; default: the newest"
    },
    "--quarantine": {"action": "store_true", "help": "read the rejected rows"},
    "--buckets": {
        "type": int,
        "help": "how many buckets each table has; default: by the number of repayments",
    },
    "--loans": {"nargs": "+", "type": int, "help": "only these loan ids"},
    "--output": {
        "help": "write all rows as Parquet to this new folder, instead of showing the first"
    },
    "logical_dates": {"nargs": "+", "type": load_stamp},
    "table": {},
    "load": {"help": "a Parquet file or folder"},
    "contract": {"help": "the YAML contract that the load was made under"},
    "statement": {},
    "declaration": {"help": "a YAML file that declares a source and views over it"},
    "model": {"help": "such as dim_branch or staging.stg_lending_loans"},
    "metrics": {"nargs": "+"},
    "job": {"choices": STREAM_JOBS},
    "name": {"choices": named_queries(), "metavar": "name", "help": "%(choices)s"},
}

COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {}


def command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@command("adopt", "--tables", "--landing")
def _adopt(spark: SparkSession, args: Arguments) -> None:
    """Initialize a landing store from a folder of existing loads, without copying them."""
    adopt_landing(
        ParquetTableSource(spark, args.tables), TableStore(spark, args.landing)
    )


@command("copy-landing", "--tables", "--landing", "--logical-date")
def _copy_landing(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy a folder of existing loads into a landing store and validate their rows."""
    return copy_landing(
        ParquetTableSource(spark, args.tables),
        TableStore(spark, args.landing),
        args.logical_date,
    )


@command("land", "load", "contract", "--store", "--stamp")
def _land(spark: SparkSession, args: Arguments) -> None:
    """Append a load under a versioned contract, quarantine invalid rows, and register both tables for SQL."""
    load_df = spark.read.parquet(args.load)
    store = TableStore(spark, args.store)
    load_df = (
        load_df.withColumn("loaded_at", lit(args.stamp)) if args.stamp else load_df
    )
    result = land_load(load_df, args.contract, store)
    register_table(store.state(), result.table)
    log.info("%s", result)


@command("show-landed", "table", "--store", "--version", "--quarantine", "--output")
def _show_landed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read all loads of a <schema>.<table> with versioned contracts as one table."""
    return read_table(
        TableStore(spark, args.store).state(), args.table, args.version, args.quarantine
    )


@command("ingest", "--sources", "--readers", "--landing", "--logical-date")
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest the eight operational tables into the landing store."""
    ingest(_sources(spark, args), TableStore(spark, args.landing), args.logical_date)


@command("ingest-screened", "--sources", "--readers", "--landing", "--logical-date")
def _ingest_screened(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest rows that satisfy their contracts, and quarantine invalid rows along with their dependent rows."""
    landing = TableStore(spark, args.landing)
    loaded_at = ingest_screened(_sources(spark, args), landing, args.logical_date)
    return (
        get_row_destinations(landing.state(), loaded_at)
        .groupBy("table_name", "destination", "reason")
        .count()
    )


@command(
    "extract",
    "table",
    "--connection",
    "--columns",
    "--readers",
    "--landing",
    "--logical-date",
)
def _extract(spark: SparkSession, args: Arguments) -> None:
    """Extract selected columns of a database table into a landing table of the same name."""
    database = Database.from_environment(args.connection)
    landing = TableStore(spark, args.landing)
    land_database_table(
        database, args.table, args.columns, landing, args.logical_date, args.readers
    )


@command(
    "build",
    "--landing",
    "--warehouse",
    "--run-date",
    "--full-refresh",
    "--keep-unchanged",
)
def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build all models from the landing tables. The run date defaults to today."""
    store = TableStore(spark, args.warehouse)
    run_date = args.run_date or load_stamp().date()
    options = {"register": True, "keep_unchanged": args.keep_unchanged}
    return count_model_rows(
        build(_landing(spark, args), store, run_date, args.full_refresh, **options)
    )


REFRESH_OPTIONS = (
    "--sources",
    "--readers",
    "--landing",
    "--warehouse",
    "--logical-date",
    "--full-refresh",
)


@command("daily", *REFRESH_OPTIONS)
def _daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest, check the snapshot history, build and test."""
    return _build_step_report(
        spark, _build_refresh(spark, args).daily(args.full_refresh)
    )


@command("carry-forward", *REFRESH_OPTIONS, "--output")
def _carry_forward(spark: SparkSession, args: Arguments) -> DataFrame:
    """Advance an existing warehouse by one day, quarantining incomplete rows, and show the diff."""
    store = TableStore(spark, args.warehouse)
    previous_warehouse = _warehouse(spark, args)
    previous_snapshot = store.state()
    require_passed(
        _build_step_report(
            spark, _build_refresh(spark, args).carry_forward(args.full_refresh)
        )
    )
    return differences.diff_models(
        previous_warehouse, _warehouse(spark, args), (previous_snapshot, store.state())
    )


@command("release", *REFRESH_OPTIONS, "--warn-on-source-tests", "--database")
def _release(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full pipeline, from ingestion to publishing and reconciling the views."""
    report = _build_refresh(spark, args).release(
        args.warn_on_source_tests, args.database, args.full_refresh
    )
    return _build_step_report(spark, report)


@command("backfill", "logical_dates", "--landing", "--warehouse")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the mart as of the given logical dates."""
    backfill_mart(
        _landing(spark, args), TableStore(spark, args.warehouse), args.logical_dates
    )


@command("publish", "--warehouse", "--database")
def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create or replace the serving views over the stored mart, and reconcile them."""
    publish(TableStore(spark, args.warehouse), args.database)
    return _reconcile(spark, args)


@command("publish-declared", "declaration", "--landing", "--warehouse")
def _publish_declared(spark: SparkSession, args: Arguments) -> None:
    """Publish the views defined in a config file over a built model."""
    view_config = ViewConfig.read(args.declaration)
    _register_models(spark, args)
    view_config.publish(spark)


@command("catalog", "--landing", "--warehouse", "--output")
def _catalog(spark: SparkSession, args: Arguments) -> DataFrame:
    """Register the built models in the SQL catalog by layer, and list their columns."""
    _register_models(spark, args)
    return list_model_columns(spark)


@command("reconcile-sources", "--sources", "--readers", "--landing", "--output")
def _reconcile_sources(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the records that differ between the operational tables and the landing tables."""
    sources = _sources(spark, args)
    tables = {name: sources.read(name) for name in schemas.OPERATIONAL_SPECS}
    return differences.diff_landing_against_sources(_landing(spark, args), tables)


@command("reconcile", "--warehouse", "--database")
def _reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check that the serving views exist and that their totals match the mart."""
    return reconcile_totals(TableStore(spark, args.warehouse).read(MART), args.database)


@command("check-history", "--landing")
def _check_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check that enough snapshots have landed to build history."""
    return suites.history_gate(_landing(spark, args))


@command("check-contracts", "--landing")
def _check_contracts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the landing tables against their contracts. A missing contract or table is a failure."""
    landing = _landing(spark, args)
    excluded_tables = {
        *schemas.FEED_SPECS,
        *schemas.EXPORT_SPECS,
        *QUARANTINES.values(),
    }
    tables = landing.as_found(
        name for name in landing.names() if name not in excluded_tables
    )
    return contracts.contract_report(spark, tables, schemas.LANDING_SPECS)


@command("check-source-contracts", "--sources", "--readers")
def _check_source_contracts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the operational tables against their contracts before ingestion."""
    return contracts.contract_report(
        spark,
        _sources(spark, args).as_found(schemas.OPERATIONAL_SPECS),
        schemas.OPERATIONAL_SPECS,
    )


@command("check-contract-files", "--files", "--landing")
def _check_contract_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate tables against the contracts defined in YAML files."""
    specs = {
        contract.spec.name: contract.spec for contract in map(Contract.read, args.files)
    }
    return contracts.contract_report(
        spark, _landing(spark, args).as_found(specs), specs
    )


@command("run-checks", "--files", "--landing", "--built", "--logical-date", "--output")
def _run_checks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the checks defined in YAML files against landing tables, feeds and models."""
    return run_check_files(
        _build_all_tables(spark, args, args.logical_date.date()).read,
        args.files,
        args.logical_date,
    )


@command("test-sources", "--landing")
def _test_sources(spark: SparkSession, args: Arguments) -> DataFrame:
    """Test the landing tables' keys, required columns, accepted status values and referential integrity."""
    return suites.run_source_tests(_landing(spark, args))


@command("test-marts", "--warehouse")
def _test_marts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Test the built dimensions, facts and mart."""
    return suites.run_mart_tests(TableStore(spark, args.warehouse).state())


@command("scan", "--landing", "--logical-date")
def _scan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Scan the landing tables for missing data, duplicates, invalid values and stale loads."""
    return suites.scan_landing(_landing(spark, args), args.logical_date)


@command("merge-policies", "--tables", "--store", "--logical-date")
def _merge_policies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the policy extract and upsert it into the stored policies."""
    extract_df = ParquetTableSource(spark, args.tables).read(
        schemas.POLICY_EXTRACT.name
    )
    return (
        merge_extract(extract_df, TableStore(spark, args.store), args.logical_date)
        .groupBy("merge_action")
        .count()
    )


@command("upsert-customers", "--tables", "--store")
def _upsert_customers(spark: SparkSession, args: Arguments) -> None:
    """Upsert batches of customers into their current-state table."""
    batches_df = ParquetTableSource(spark, args.tables).read(schemas.CUSTOMERS.name)
    current_state.upsert_customers(batches_df, TableStore(spark, args.store))


@command("append-repayments", "--tables", "--store", "--logical-date")
def _append_repayments(spark: SparkSession, args: Arguments) -> None:
    """Append a load of repayments, rejecting it if it would create duplicate ids."""
    load_df = ParquetTableSource(spark, args.tables, schemas.OPERATIONAL_SPECS).read(
        schemas.REPAYMENTS.name
    )
    result = current_state.append_repayments(
        load_df, TableStore(spark, args.store), args.logical_date
    )
    if not result.appended:
        raise ChecksFailed(
            f"refused {result.offered_rows} rows: {result.clashing_ids} ids would repeat"
        )


@command("apply-loan-changes", "--tables", "--landing", "--store")
def _apply_loan_changes(spark: SparkSession, args: Arguments) -> None:
    """Apply CDC upserts and deletes to a copy of the landed loans."""
    change_log_df = ParquetTableSource(spark, args.tables).read(
        schemas.LOAN_CHANGES.name
    )
    current_state.apply_loan_changes(
        change_log_df, _landing(spark, args), TableStore(spark, args.store)
    )


@command("extend-customers", "--landing", "--store")
def _extend_customers(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a stored customer dimension with unprocessed snapshots."""
    incremental.extend_customer_dimension(
        _landing(spark, args), TableStore(spark, args.store)
    )


@command("fold-repayments", "--landing", "--store", "--output")
def _fold_repayments(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new and changed repayments into the stored monthly totals, and show the changes."""
    return incremental.update_repayment_totals(
        _landing(spark, args), TableStore(spark, args.store)
    )


@command("store-loan-book", "--landing", "--store", "--buckets")
def _store_loan_book(spark: SparkSession, args: Arguments) -> None:
    """Write loans and repayments bucketed by loan for shuffle-free joins, and register them in the loan_book schema."""
    store_loan_book(
        _landing(spark, args), TableStore(spark, args.store), buckets=args.buckets
    )


@command("statements", "--store", "--loans", "--output")
def _statements(spark: SparkSession, args: Arguments) -> DataFrame:
    """Generate loan statements with running balances from a stored loan book."""
    register_loan_book(TableStore(spark, args.store).state())
    return (
        statements(spark).where(col("loan_id").isin(args.loans))
        if args.loans
        else statements(spark)
    )


@command(
    "stream",
    "job",
    "--tables",
    "--landing",
    "--warehouse",
    "--store",
    "--interval",
    "--max-files",
)
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on a feed in the tables folder."""
    job = STREAM_JOBS[args.job](_warehouse(spark, args))
    feed_df = ParquetTableSource(spark, args.tables).stream(
        job.feed.name, args.max_files
    )
    store = TableStore(spark, args.store)
    ProgressLog(store).follow({job.name: job.start(feed_df, store, args.interval)})


@command("stream-progress", "--store", "--output")
def _stream_progress(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the micro-batches of a running or finished streaming job, newest first, with row counts and durations."""
    return ProgressLog(TableStore(spark, args.store)).read().sort(desc("started_at"))


@command("stream-raw", "--tables", "--store", "--interval", "--max-files")
def _stream_raw(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest the three raw feeds unchanged, writing an audit record for every micro-batch."""
    feeds = ParquetTableSource(spark, args.tables)
    audit = FeedAudit(TableStore(spark, args.store))
    audit.run(lambda name: feeds.stream(name, args.max_files), args.interval)
    return audit.totals()


@command("audit-log", "--store", "--output")
def _audit_log(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the audit records of stream-raw, which may still be running."""
    return (
        FeedAudit(TableStore(spark, args.store))
        .batches()
        .sort(desc("batch_id"), "feed")
    )


@command(
    "stream-mart",
    "--tables",
    "--landing",
    "--store",
    "--run-date",
    "--max-files",
    "--output",
)
def _stream_mart(spark: SparkSession, args: Arguments) -> DataFrame:
    """Process all available data from the three feeds and update a separate live mart."""
    feeds = ParquetTableSource(spark, args.tables)
    live_mart = LiveMart(
        _landing(spark, args),
        TableStore(spark, args.store),
        args.run_date or load_stamp().date(),
    )
    return live_mart.catch_up(lambda name: feeds.stream(name, args.max_files))


@command("show", "model", "--landing", "--warehouse", "--output")
def _show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a built model."""
    return _warehouse(spark, args).read(args.model)


@command("sql", "statement", "--landing", "--warehouse", "--output")
def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query the built models in Spark SQL, using unqualified or layer-qualified names."""
    _register_models(spark, args)
    return _warehouse(spark, args).sql(args.statement)


SLICE_OPTIONS = ("--by", "--grain", "--where", "--first-day", "--last-day")


@command("metrics", "metrics", "--landing", "--warehouse", *SLICE_OPTIONS, "--output")
def _metrics(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate declared metrics over the built warehouse."""
    return evaluate_metrics(_warehouse(spark, args), _build_metric_request(args))


@command(
    "metric-files",
    "metrics",
    "--files",
    "--landing",
    "--built",
    "--run-date",
    *SLICE_OPTIONS,
    "--output",
)
def _metric_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate the metrics defined in YAML files over landing tables and models."""
    tables = _build_all_tables(spark, args, args.run_date or load_stamp().date())
    return evaluate_from_files(tables, args.files, _build_metric_request(args))


@command("query", "name", "--tables", "--run-date", "--output")
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query directly on a folder of tables."""
    query = named_queries()[args.name]
    if args.run_date and "run_date" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.name} takes no run date")
    return query(
        spark, args.tables, **({"run_date": args.run_date} if args.run_date else {})
    )


def _landing(
    spark: SparkSession, args: Arguments
) -> StoreSnapshot | ParquetTableSource:
    snapshot = TableStore(spark, args.landing).state()
    return snapshot if snapshot.tables else ParquetTableSource(spark, args.landing)


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return open_warehouse(_landing(spark, args), TableStore(spark, args.warehouse))


def _build_all_tables(
    spark: SparkSession, args: Arguments, run_date: date
) -> TableCatalog:
    return TableCatalog(
        _warehouse(spark, args)
        if args.warehouse
        else Warehouse(_landing(spark, args), run_date)
    )


def _build_metric_request(args: Arguments) -> MetricRequest:
    filters = {attribute: values for attribute, *values in args.where}
    return MetricRequest(
        args.metrics, args.by, args.grain, filters, args.first_day, args.last_day
    )


def _register_models(spark: SparkSession, args: Arguments) -> None:
    register_models(_landing(spark, args), TableStore(spark, args.warehouse).state())


def _sources(
    spark: SparkSession, args: Arguments
) -> ParquetTableSource | DatabaseTables:
    if args.sources:
        return ParquetTableSource(spark, args.sources, schemas.OPERATIONAL_SPECS)
    databases = {
        system: Database.from_environment(prefix)
        for system, prefix in CONNECTION_PREFIXES.items()
    }
    return DatabaseTables(spark, databases, args.readers)


def _build_refresh(spark: SparkSession, args: Arguments) -> Refresh:
    landing = TableStore(spark, args.landing)
    store = TableStore(spark, args.warehouse)
    return Refresh(_sources(spark, args), landing, store, args.logical_date)


def _build_step_report(spark: SparkSession, report: RunReport) -> DataFrame:
    outcome = col("outcome")
    return report.to_frame(spark).withColumn(
        "passed", when(outcome != SKIPPED, outcome != FAILED)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="branchtally", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows of a result to show"
    )
    parser.set_defaults(output=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _output_result(result_df: DataFrame, args: Arguments) -> None:
    """Show or write a result. If it has a ``passed`` column, treat it as a report and raise on any failed row."""
    is_report = "passed" in result_df.columns
    if is_report:
        result_df = stash(result_df, "report")
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
    if is_report:
        require_passed(result_df)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = args.handler(spark or build_session(master=args.master), args)
        if result_df is not None:
            _output_result(result_df, args)
    except (ChecksFailed, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0

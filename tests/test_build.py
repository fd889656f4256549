"""Tests for the materialized warehouse: tables, storage layout, metrics and views."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from branchtally.clock import DEFAULT_RUN_DATE
from branchtally.definitions import render_definition
from branchtally.jobs import build as build_job
from branchtally.jobs.build import build, open_warehouse
from branchtally.jobs.layout import FACT_LAYOUTS, read_facts_between
from branchtally.jobs.model_catalog import list_model_columns, register_models
from branchtally.jobs.refresh import publish
from branchtally.plans.warehouse import (
    FACTS,
    LAYER_BY_MODEL,
    LAYERS,
    MART,
    STAGING_SPECS,
)
from branchtally.quality.suites import run_mart_tests
from branchtally.serving.declarations import ViewConfig
from branchtally.serving.metrics import MetricRequest, evaluate_metrics
from branchtally.serving.semantics import METRICS
from branchtally.serving.views import (
    EXECUTIVE_TREND,
    View,
    publish_views,
    reconcile_totals,
)
from branchtally.sources import catalog
from branchtally.sources.files import ParquetTableSource
from branchtally.sources.store import TableStore
from tests.comparison import assert_matches_sql, run_sql
from tests.plans import get_scan_metric
from tests.tables import create_df, loan, repayment, collect_sorted_rows


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    build(ParquetTableSource(spark, awkward_dir), store, DEFAULT_RUN_DATE)
    return store


@pytest.fixture
def warehouse(spark, awkward_dir, built):
    return open_warehouse(
        ParquetTableSource(spark, awkward_dir), TableStore(spark, built.folder.location)
    )


@pytest.mark.parametrize("model", [*LAYERS["intermediate"], *LAYERS["marts"]])
def test_materialized_models_match_sql_definitions(warehouse, awkward_dir, model):
    df = warehouse.read(model)
    if model in LAYERS["marts"] and model != "dim_date":
        [(built_at,)] = collect_sorted_rows(df.select("loaded_at").distinct())
        assert timedelta(0) < datetime.now(UTC) - built_at < timedelta(hours=1)
        df = df.drop("loaded_at")
    assert_matches_sql(
        df.drop("month_start_date") if model in FACTS else df,
        render_definition(model),
        awkward_dir,
    )


def test_interrupted_build_leaves_tables_unchanged(folder_of, built, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    tables_before = built.state().tables
    monkeypatch.setattr(build_job, "store_fact", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        build(folder_of(), built, DEFAULT_RUN_DATE, full_refresh=True)
    assert built.state().tables == tables_before


def test_date_range_read_prunes_month_partitions(built):
    actual_df = read_facts_between(
        built, "fact_repayment", date(2026, 1, 20), date(2026, 2, 5)
    )
    expected_df = built.read("fact_repayment").where(
        "payment_date_key BETWEEN 20260120 AND 20260205"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df) != []
    assert (
        "PartitionFilters: [isnotnull(month_start_date"
        in actual_df._jdf.queryExecution().simpleString()
    )


def test_fact_files_are_sorted_and_have_bloom_filters(built, awkward_dir):
    layout = FACT_LAYOUTS["fact_repayment"]
    for uri in built.read("fact_repayment").inputFiles():
        arrow_table = pq.read_table(
            unquote(urlparse(uri).path), columns=list(layout.order)
        )
        rows = [tuple(row.values()) for row in arrow_table.to_pylist()]
        assert rows == sorted(rows)
    (table_uri,) = built.state().paths("fact_repayment")
    bloom_filter_sql = f"""
        SELECT DISTINCT path_in_schema FROM parquet_metadata('{urlparse(table_uri).path}/*/*.parquet')
        WHERE bloom_filter_offset IS NOT NULL"""
    assert (
        "repayment_id" in run_sql(bloom_filter_sql, awkward_dir).column(0).to_pylist()
    )


def test_mart_tests_detect_duplicate_and_orphaned_keys(warehouse):
    warehouse.pin("dim_branch", warehouse.dim_branch.where("branch_id <> 1"))
    warehouse.pin("fact_claim", warehouse.fact_claim.union(warehouse.fact_claim))
    assert collect_sorted_rows(
        run_mart_tests(warehouse).where("NOT passed"),
        "model",
        "test_name",
        "column_name",
    ) == [
        ("fact_claim", "unique", "claim_id"),
        ("fact_disbursement", "relationships", "branch_key"),
    ]


def test_evaluates_all_metrics_in_one_request(warehouse):
    (totals,) = evaluate_metrics(warehouse, MetricRequest(list(METRICS))).collect()
    assert len(totals) == 18 and None not in totals
    assert totals.calendar_rows == 1601
    assert (
        totals.total_loan_disbursement_amount
        == totals.fct_total_loan_disbursement_amount
    )


def test_metrics_support_two_hop_joins_with_filters_and_grains(warehouse, awkward_dir):
    request = MetricRequest(
        ["fct_total_repayment_amount"],
        by=["loan__branch__city", "loan__disbursement_date__year"],
        grain="week",
        where={
            "repayment_status": "completed",
            "calendar_day__iso_day_of_week": lambda day: day < 6,
        },
        first_day=date(2025, 11, 1),
        last_day=date(2026, 3, 1),
    )
    expected_sql = """-- uses: fact_repayment, fact_disbursement
        SELECT
            date_trunc('week', paid_at)::DATE AS period_start, city AS loan__branch__city,
            date_trunc('year', disbursement_date)::DATE AS loan__disbursement_date__year,
            sum(repayment_amount)::DECIMAL(24, 2) AS fct_total_repayment_amount
        FROM fact_repayment LEFT JOIN (FROM fact_disbursement JOIN dim_branch USING (branch_key)) USING (loan_id)
        WHERE repayment_status = 'completed' AND isodow(paid_at) < 6 AND payment_date_key BETWEEN 20251101 AND 20260301
        GROUP BY ALL"""
    assert_matches_sql(
        evaluate_metrics(warehouse, request),
        render_definition("expected", {"expected": expected_sql}),
        awkward_dir,
    )


@pytest.mark.parametrize(
    "request_, problem",
    [
        (MetricRequest([]), "at least one metric"),
        (MetricRequest(["profit"]), "unknown metric"),
        (MetricRequest(["total_claim_amount"], grain="week"), "kept by month"),
        (MetricRequest(["calendar_rows"], grain="fortnight"), "unknown grain"),
        (
            MetricRequest(["fct_total_claim_amount"], by=["branch__city"]),
            "cannot be reached from claim",
        ),
        (
            MetricRequest(["fct_total_claim_amount"], by=["claim_status__month"]),
            "not a date",
        ),
    ],
)
def test_invalid_metric_request_raises_descriptive_error(warehouse, request_, problem):
    with pytest.raises(ValueError, match=problem):
        evaluate_metrics(warehouse, request_)


def test_trend_uses_ratio_of_sums_not_mean_of_ratios(spark):
    schema = "month_start_date date, repayment_amount decimal(24,2), loan_disbursement_amount decimal(24,2)"
    rows = [
        (date(2026, 1, 1), Decimal(repaid), Decimal(disbursed))
        for repaid, disbursed in ((10, 100), (270, 300))
    ]
    zero_columns = dict.fromkeys(
        ["claim_amount", "number_of_loans", "cross_sell_customer_count"], lit(0)
    )
    trend_df = EXECUTIVE_TREND.over(
        create_df(spark, schema, rows).withColumns(zero_columns)
    )
    assert collect_sorted_rows(
        trend_df, "repayment_coverage_ratio", "avg_disbursement_per_loan"
    ) == [(0.7, None)]


def test_published_views_reflect_latest_build(spark, folder_of, store):
    def build_with_repayment(amount: int) -> None:
        landing = folder_of(
            lending_loans=[loan()],
            lending_repayments=[repayment(amount=Decimal(amount))],
        )
        build(landing, store, DEFAULT_RUN_DATE)

    build_with_repayment(10)
    publish(store)
    publish(store, "following")
    build_with_repayment(20)
    for view in ("executive_monthly_trend", "following.executive_monthly_trend"):
        assert collect_sorted_rows(
            spark.sql(f"SELECT total_repayment_amount FROM {view}")
        ) == [(20,)]


def test_catalog_metadata_matches_model_definitions(spark, awkward, awkward_dir, built):
    register_models(awkward, built.state())
    expected = []
    for model, layer in LAYER_BY_MODEL.items():
        definition_name = (
            f"stage_{STAGING_SPECS[model].source_table.removeprefix('loan_')}"
            if model in STAGING_SPECS
            else model
        )
        arrow_table = run_sql(render_definition(definition_name), awkward_dir)
        dtypes = spark.createDataFrame(arrow_table.slice(0, 0)).dtypes
        expected += [
            (
                layer,
                model,
                column,
                dtype,
                len(arrow_table),
                arrow_table[column].null_count,
            )
            for column, dtype in dtypes
        ]
        if layer == "marts" and model != "dim_date":
            expected.append(
                (layer, model, "loaded_at", "timestamp", len(arrow_table), 0)
            )
    assert collect_sorted_rows(list_model_columns(spark.newSession())) == sorted(
        expected
    )


def test_sql_month_filter_reads_one_partition(spark, awkward, built):
    register_models(awkward, built.state(), ["fact_repayment"])
    february_ids = collect_sorted_rows(
        read_facts_between(
            built, "fact_repayment", date(2026, 2, 1), date(2026, 2, 28)
        ),
        "repayment_id",
    )
    for statement in (
        "SELECT * FROM marts.fact_repayment WHERE payment_date_key BETWEEN 20260201 AND 20260228",
        "SELECT * FROM marts.fact_repayment WHERE payment_date_key div 100 = 202602",
        "SELECT * FROM by_month.fact_repayment WHERE month_start_date = '2026-02-01'",
    ):
        actual_df = spark.newSession().sql(statement)
        assert (
            get_scan_metric(actual_df, "numPartitions")
            == 1
            < len(built.state().partitions("fact_repayment"))
        )
        assert collect_sorted_rows(actual_df, "repayment_id") == february_ids


def test_registered_models_and_configured_views_reflect_only_committed_builds(
    spark, folder_of, store, tmp_path, monkeypatch
):
    def build_with_repayment(amount: int, **options) -> None:
        landing = folder_of(
            lending_loans=[loan()],
            lending_repayments=[repayment(amount=Decimal(amount))],
        )
        build(landing, store, DEFAULT_RUN_DATE, **options)

    build_with_repayment(10, register=True)
    views = [
        {
            "name": "repaid",
            "sql": "SELECT repayment_amount FROM {source_relation}",
            "owner": "ignored",
        },
        {
            "name": "repaid_again",
            "sql": "SELECT * FROM semantic.repaid",
            "type": "view",
        },
    ]
    (tmp_path / "views.yml").write_text(
        json.dumps({"source": {"schema": "marts", "table": MART}, "artifacts": views})
    )
    ViewConfig.read(tmp_path / "views.yml").publish(spark)
    build_with_repayment(20)
    monkeypatch.setattr(build_job, "store_fact", None)
    with pytest.raises(TypeError):
        build_with_repayment(30)
    amounts_sql = """
        SELECT amount FROM staging.stg_lending_repayments
        UNION ALL SELECT repayment_amount_all FROM intermediate.daily_loan_cashflow
        UNION ALL SELECT * FROM semantic.repaid_again"""
    assert collect_sorted_rows(spark.newSession().sql(amounts_sql)) == [(20,)] * 3


@pytest.mark.parametrize(
    "flaw",
    [
        {"source": None},
        {"source": {"schema": "marts"}},
        {"artifacts": []},
        {
            "artifacts": [
                {"name": "declared", "sql": "SELECT 1 AS one"},
                {"name": "no_query"},
            ]
        },
        {
            "artifacts": [
                {"name": "declared", "sql": "SELECT 1 AS one", "type": "table"}
            ]
        },
    ],
)
def test_invalid_view_config_publishes_no_views(spark, tmp_path, flaw):
    view = {"name": "declared", "sql": "SELECT 1 AS one"}
    valid_config = {"source": {"schema": "marts", "table": MART}, "artifacts": [view]}
    (tmp_path / "views.yml").write_text(json.dumps(valid_config | flaw))
    with pytest.raises(ValueError):
        ViewConfig.read(tmp_path / "views.yml").publish(spark)
    assert not spark.catalog.tableExists("semantic.declared")


def test_reconciliation_detects_mismatched_totals_and_missing_views(spark, built):
    def run_reconciliation(mart_df):
        return collect_sorted_rows(
            reconcile_totals(mart_df, "reconciled"), "views_found", "passed"
        )

    publish(built, "reconciled")
    mart_df = built.read(MART)
    assert run_reconciliation(mart_df) == [(3, True)] * 3
    assert run_reconciliation(
        mart_df.withColumn("claim_amount", col("claim_amount") + 1)
    ) == [(3, False), (3, True), (3, True)]
    spark.sql("DROP VIEW reconciled.executive_monthly_trend")
    assert run_reconciliation(mart_df) == [(2, False)] * 3


@pytest.mark.parametrize(
    "source, view",
    [
        ("", View("v", "SELECT 1")),
        ("t", View("", "SELECT 1")),
        ("t", View("v", " ")),
        ("t", View("v", "SELECT 1", kind="table")),
    ],
)
def test_invalid_source_or_view_definition_publishes_no_views(spark, source, view):
    with pytest.raises(ValueError):
        publish_views(spark, source, [View("sound_view", "SELECT 1 AS one"), view])
    assert not spark.catalog.tableExists("sound_view")


def test_crash_during_registration_leaves_all_views_on_same_build(
    spark, folder_of, store, monkeypatch
):
    def build_with_repayment(amount: int) -> None:
        landing = folder_of(
            lending_loans=[loan()],
            lending_repayments=[repayment(amount=Decimal(amount))],
        )
        build(landing, store, DEFAULT_RUN_DATE, register=True)

    def crash_after_cutover(session, name: str, query: str, database: str) -> None:
        if "pulled" not in query:
            raise SystemExit
        original_create_view(session, name, query, database)

    build_with_repayment(10)
    original_create_view = catalog.create_view
    monkeypatch.setattr(catalog, "create_view", crash_after_cutover)
    with pytest.raises(SystemExit):
        build_with_repayment(20)
    amounts_sql = f"""
        SELECT amount FROM staging.stg_lending_repayments
        UNION ALL SELECT repayment_amount_all FROM intermediate.daily_loan_cashflow
        UNION ALL SELECT repayment_amount FROM marts.{MART}"""
    assert collect_sorted_rows(spark.newSession().sql(amounts_sql)) == [(20,)] * 3
    monkeypatch.undo()
    build_with_repayment(30)
    assert (
        collect_sorted_rows(spark.sql(amounts_sql)) == [(30,)] * 3
        and get_scan_metric(spark.table(f"marts.{MART}"), "numFiles") == 1
    )

import re
from pathlib import Path

import pytest

from branchtally.cli import COMMANDS, main
from branchtally.jobs.build import build
from branchtally.quality.check_files import FEED_CHECKS
from branchtally.serving.declarations import CLAIM_VIEWS_PATH
from branchtally.serving.metric_files import COLLECTION_METRICS_PATH
from branchtally.sources.store import TableStore
from branchtally.streaming.loans import MergeLoans
from tests.tables import (
    LOADS,
    branch,
    customer,
    loan,
    repayment,
    collect_sorted_rows,
    write_table,
    write_tables,
)


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert name in capsys.readouterr().out


def test_end_to_end_from_historical_loads_to_metrics(
    run, spark, tmp_path, awkward_dir, capsys
):
    history_dir = write_tables(
        tmp_path / "earlier",
        lending_branches=[branch(1, load) for load in LOADS[:2]],
        lending_customers=[customer(1, load) for load in LOADS[:2]],
    )
    sources_dir = write_tables(
        tmp_path / "sources",
        lending_branches=[branch()],
        lending_customers=[customer()],
        lending_loans=[loan()],
        lending_repayments=[repayment(1), repayment(2, status="failed")],
    )
    landing_args = ("--landing", tmp_path / "landing")
    store_args = (*landing_args, "--warehouse", tmp_path / "warehouse")

    assert run("adopt", "--tables", history_dir, *landing_args) == 0
    assert run("check-history", *landing_args) == 1
    assert (
        run(
            "daily",
            "--sources",
            sources_dir,
            *store_args,
            "--logical-date",
            "2026-04-11",
        )
        == 0
    )
    assert run("check-contracts", *landing_args) == 0
    assert run("scan", *landing_args, "--logical-date", "2026-05-01") == 1
    assert run("publish", *store_args[2:], "--database", "from_the_shell") == 0
    assert run("show", "marts.dim_branch", *store_args) == 0

    metric_args = (
        "--by",
        "branch__city",
        "--where",
        "repayment_status",
        "completed",
        "--output",
        tmp_path / "out",
    )
    assert (
        run(
            "metrics",
            "fct_total_repayment_amount",
            *store_args,
            *metric_args,
            "--last-day",
            "2026-03-01",
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("Aston", 10)
    ]

    capsys.readouterr()
    assert (
        run(
            "sql",
            "SELECT city FROM fact_disbursement JOIN dim_branch USING (branch_key)",
            *store_args,
        )
        == 0
    )
    assert "Aston" in capsys.readouterr().out

    assert (
        run(
            "stream",
            "merge_loans",
            "--tables",
            awkward_dir,
            *store_args,
            "--store",
            tmp_path / "stream",
        )
        == 0
    )
    assert (
        MergeLoans.MIRROR.live(
            TableStore(spark, str(tmp_path / "stream")).state()
        ).count()
        > 1
    )
    assert run("stream-progress", "--store", tmp_path / "stream") == 0
    assert "merge_loans" in capsys.readouterr().out

    assert run("publish-declared", CLAIM_VIEWS_PATH, *store_args) == 0
    assert run("sql", "SELECT count(*) FROM marts.dim_branch", *store_args) == 0
    assert (
        run(
            "reconcile-sources",
            "--sources",
            sources_dir,
            *landing_args,
            "--output",
            tmp_path / "differences",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "differences")).isEmpty()


def test_commands_load_yaml_config_files(run, spark, tmp_path, caplog):
    loans = [loan(1), loan(2, status="lost")]
    tables_dir = write_tables(
        tmp_path / "tables", lending_loans=loans, lending_repayments=[repayment()]
    )
    checks_path = tmp_path / "checks.yml"
    contract_path = tmp_path / "contract.yml"
    store_args = ("--store", tmp_path / "store")
    checks_path.write_text(
        "checks for daily_loan_cashflow: [min(repayment_amount_all) >= 10]"
    )
    assert run("run-checks", "--landing", tables_dir, "--files", checks_path) == 0
    assert (
        run("run-checks", "--landing", tables_dir, "--files", checks_path, FEED_CHECKS)
        == 1
    )

    ratio_args = (
        "collection_ratio",
        "--files",
        COLLECTION_METRICS_PATH,
        "--output",
        tmp_path / "ratio",
    )
    assert (
        run(
            "metric-files",
            *ratio_args,
            "--landing",
            tables_dir,
            "--where",
            "loan__loan_status",
            "active",
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "ratio"))) == [(0.1,)]

    columns = "{loan_id: {physical_type: bigint}, status: {physical_type: text, enum: [active]}}"
    contract_path.write_text(
        f"{{contract_version: 1.0.0, schema: staging, table: lending_loans, columns: {columns}}}"
    )
    assert (
        run("land", f"{tables_dir}/lending_loans.parquet", contract_path, *store_args)
        == 0
    )
    assert (
        run(
            "show-landed",
            "staging.lending_loans",
            *store_args,
            "--output",
            tmp_path / "landed",
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "landed"))) == [
        ("1.0.0", 1, "active")
    ]
    assert (
        run("check-contract-files", "--landing", tables_dir, "--files", contract_path)
        == 1
    )
    assert "unlisted_rows=1" in caplog.text


def test_downstream_commands_read_loan_book_and_audit_log(
    run, spark, awkward_dir, tmp_path
):
    tables_dir = write_tables(
        tmp_path / "tables", lending_loans=[loan(1)], lending_repayments=[repayment()]
    )
    assert (
        run(
            "store-loan-book",
            "--landing",
            tables_dir,
            "--store",
            tmp_path / "book",
            "--buckets",
            2,
        )
        == 0
    )
    assert (
        run(
            "statements",
            "--store",
            tmp_path / "book",
            "--loans",
            1,
            "--output",
            tmp_path / "statement",
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "statement")), "balance_after"
    ) == [(90,)]
    assert run("stream-raw", "--tables", awkward_dir, "--store", tmp_path / "raw") == 0
    assert (
        run("audit-log", "--store", tmp_path / "raw", "--output", tmp_path / "log") == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "log")).where("rows_read = row_count").count()
        == 3
    )


def test_query_exits_nonzero_for_failed_checks_and_zero_for_regular_queries(
    run, awkward_dir
):
    assert run("query", "source_test_suite", "--tables", awkward_dir) == 1
    assert (
        run(
            "query",
            "monthly_loss_ratio",
            "--tables",
            awkward_dir,
            "--run-date",
            "2026-01-31",
        )
        == 0
    )


def test_table_without_contract_fails_contract_check(run, tmp_path, caplog):
    write_table(tmp_path / "stray.parquet", "lending_branches", [])
    assert run("check-contracts", "--landing", write_tables(tmp_path)) == 1
    assert "5 failed" in caplog.text and "table_name=stray" in caplog.text


def test_rejected_append_exits_nonzero(run, awkward_dir, tmp_path):
    append_args = ("append-repayments", "--tables", awkward_dir, "--store", tmp_path)
    assert [run(*append_args), run(*append_args)] == [0, 1]


@pytest.mark.parametrize(
    "name, inputs, table",
    [
        ("merge-policies", ["--tables"], "insurance_policies"),
        ("upsert-customers", ["--tables"], "lending_customers"),
        ("apply-loan-changes", ["--tables", "--landing"], "loans_by_log_position"),
        ("extend-customers", ["--landing"], "dim_customer_incremental"),
        ("fold-repayments", ["--landing"], "monthly_repayments"),
    ],
)
def test_incremental_commands_create_target_table(
    run, spark, awkward_dir, tmp_path, name, inputs, table
):
    assert (
        run(
            name, "--store", tmp_path, *(f"{option}={awkward_dir}" for option in inputs)
        )
        == 0
    )
    assert not TableStore(spark, str(tmp_path)).read(table).isEmpty()


def test_sources_with_extra_loaded_at_column_fail_contract_check(
    run, empty_dir, caplog
):
    assert run("check-source-contracts", "--sources", empty_dir) == 1
    assert caplog.text.count("column_name=loaded_at, schema_state=extra") == 8


def test_missing_connection_settings_fail_with_descriptive_error(
    run, tmp_path, monkeypatch, caplog
):
    monkeypatch.delenv("LENDING_DB_URL", raising=False)
    assert run("ingest", "--landing", tmp_path) == 1
    assert "missing connection settings: LENDING_DB_URL" in caplog.text


def test_invalid_logical_date_exits_with_usage_error(run, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("ingest", "--landing", tmp_path, "--logical-date", "tomorrow")

"""End-to-end jobs: the daily refresh, a lenient variant of it, and a release that publishes the serving views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from branchtally.clock import LogicalDate, load_stamp
from branchtally.jobs.build import build, register_mart
from branchtally.jobs.ingest import ingest, landed_rows
from branchtally.jobs.quarantine import RowValidator, incomplete_rows, ingest_screened
from branchtally.jobs.steps import StepRole, RunReport, Step, run_steps
from branchtally.operators.checks import count_failures
from branchtally.operators.frames import union_by_name
from branchtally.plans.warehouse import LAYER_BY_MODEL, MART
from branchtally.quality import contracts, suites
from branchtally.serving.views import publish_views, reconcile_totals
from branchtally.sources.catalog import qualify_name
from branchtally.sources.files import TableSource
from branchtally.sources.schemas import LANDING_SPECS
from branchtally.sources.store import TableStore


def publish(store: TableStore, database: str | None = None) -> dict[str, DataFrame]:
    """Create or replace the serving views over the stored mart. The views also reflect later builds."""
    register_mart(store, database)
    return publish_views(store.spark, qualify_name(MART, database), database=database)


class Refresh:
    """Pipeline from the operational systems to the warehouse for one logical date, whose day is the run date.

    Each check writes its full report to the warehouse table ``<step>_results``, keyed by ``logical_date``.
    """

    def __init__(
        self,
        sources: TableSource,
        landing: TableStore,
        store: TableStore,
        logical_date: LogicalDate,
    ):
        self._sources = sources
        self._landing = landing
        self._store = store
        self._stamp = load_stamp(logical_date)

    def daily(self, full_refresh: bool = False) -> RunReport:
        """Ingest, check the snapshot history, build and test. Test failures fail the run without a rollback."""
        return self._run(
            "daily",
            *self._through_build(full_refresh, serve=True),
            Step("source_tests", StepRole.TEST, self._test_sources),
            Step("mart_tests", StepRole.TEST, self._test_marts),
        )

    def carry_forward(self, full_refresh: bool = False) -> RunReport:
        """Ingest the day's rows, quarantining incomplete ones, then update and test the models.

        For the fact tables and the daily cashflow, only the months affected by the day's rows are rewritten.
        """
        return self._run(
            "carry_forward",
            Step("ingest", StepRole.WRITE, lambda: self._ingest(incomplete_rows)),
            Step(
                "build",
                StepRole.WRITE,
                lambda: self._build(full_refresh, serve=True, keep_unchanged=True),
            ),
            Step("mart_tests", StepRole.TEST, self._test_marts),
        )

    def release(
        self,
        warn_on_source_tests: bool = False,
        database: str | None = None,
        full_refresh: bool = False,
    ) -> RunReport:
        """Ingest, build and test, then publish and reconcile the serving views. Stop at the first failed step.

        Existing views keep serving the previous release's mart until the new one has passed its checks.
        """
        return self._run(
            "release",
            *self._through_build(full_refresh, serve=False),
            Step("contracts", StepRole.GATE, self._check_contracts),
            Step(
                "source_tests",
                StepRole.ADVICE if warn_on_source_tests else StepRole.GATE,
                self._test_sources,
            ),
            Step("mart_tests", StepRole.GATE, self._test_marts),
            Step(
                "publish",
                StepRole.ACTION,
                lambda: _count_total_rows(publish(self._store, database)),
            ),
            Step("reconcile", StepRole.GATE, lambda: self._reconcile(database)),
        )

    def _run(self, job_name: str, *steps: Step) -> RunReport:
        return run_steps(self._store, f"{job_name} {self._stamp.isoformat()}", steps)

    def _through_build(self, full_refresh: bool, serve: bool) -> list[Step]:
        return [
            Step("ingest", StepRole.WRITE, self._ingest),
            Step("history_gate", StepRole.GATE, self._check_history),
            Step("build", StepRole.WRITE, lambda: self._build(full_refresh, serve)),
        ]

    def _ingest(self, validator: RowValidator | None = None) -> int:
        if validator:
            ingest_screened(self._sources, self._landing, self._stamp, validator)
        else:
            ingest(self._sources, self._landing, self._stamp)
        return landed_rows(self._landing.state())

    def _build(
        self, full_refresh: bool, serve: bool, keep_unchanged: bool = False
    ) -> int:
        landing = self._landing.state()
        run_date = self._stamp.date()
        warehouse = build(
            landing,
            self._store,
            run_date,
            full_refresh,
            serve,
            register=True,
            keep_unchanged=keep_unchanged,
        )
        return _count_total_rows(
            {model: warehouse.read(model) for model in LAYER_BY_MODEL}
        )

    def _check_history(self) -> int:
        return self._keep("history_gate", suites.history_gate(self._landing.state()))

    def _check_contracts(self) -> int:
        landed_tables = self._landing.state().as_found(LANDING_SPECS)
        return self._keep(
            "contracts",
            contracts.column_name_report(
                self._store.spark, landed_tables, LANDING_SPECS
            ),
        )

    def _test_sources(self) -> int:
        return self._keep(
            "source_tests", suites.run_source_tests(self._landing.state())
        )

    def _test_marts(self) -> int:
        return self._keep("mart_tests", suites.run_mart_tests(self._store.state()))

    def _reconcile(self, database: str | None) -> int:
        return self._keep(
            "reconcile", reconcile_totals(self._store.read(MART), database)
        )

    def _keep(self, step_name: str, report_df: DataFrame) -> int:
        """Write a check's report, overwriting any for this logical date, and return its failure count."""
        table = f"{step_name}_results"
        is_current_run = col("logical_date") == lit(self._stamp)
        with self._store.transaction() as txn:
            txn.replace_where(
                table,
                is_current_run,
                report_df.withColumn("logical_date", lit(self._stamp)),
            )
            return count_failures(txn.read(table).where(is_current_run))


def _count_total_rows(tables: Mapping[str, DataFrame]) -> int:
    return union_by_name(df.select() for df in tables.values()).count()

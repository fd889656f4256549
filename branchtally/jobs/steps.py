"""Run a job's steps in order, record their outcomes, and resume interrupted runs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from branchtally.operators.checks import ChecksFailed
from branchtally.operators.frames import literal_rows
from branchtally.sources.store import TableStore

log = logging.getLogger(__name__)

PASSED = "passed"
WARNED = "warned"
FAILED = "failed"
SKIPPED = "skipped"


class StepRole(Enum):
    """How the count returned by a step (its ``figure``) affects the run."""

    WRITE = "any figure passes; a restarted run does not repeat the step"
    ACTION = "any figure passes"
    GATE = "a figure above zero fails the run and skips all later steps"
    TEST = "a figure above zero fails the run, which goes on"
    ADVICE = "a figure above zero is only a warning"


@dataclass(frozen=True)
class Step:
    """A job step. ``run`` executes it and returns the number of rows written or failures found."""

    name: str
    role: StepRole
    run: Callable[[], int]


@dataclass(frozen=True)
class StepOutcome:
    step_number: int
    step: str
    figure: int | None
    outcome: str


@dataclass(frozen=True)
class RunReport:
    run: str
    steps: tuple[StepOutcome, ...]

    @property
    def passed(self) -> bool:
        return all(step.outcome != FAILED for step in self.steps)

    def outcome_of(self, step_name: str) -> str:
        return next(result.outcome for result in self.steps if result.step == step_name)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "step_number: int, step: string, figure: bigint, outcome: string"
        return literal_rows(spark, [asdict(step) for step in self.steps], schema)


def run_steps(store: TableStore, run_id: str, steps: Sequence[Step]) -> RunReport:
    """Run the steps and record their outcomes in the store's metadata under ``last_run``.

    A step that raises ``ChecksFailed`` is marked as failed. Any other error leaves the run unfinished, and a retry
    with the same ``run_id`` skips the completed write steps. Rerunning a finished run starts from the first step.
    """
    checkpoint = store.state().notes.get("unfinished_run") or {}
    completed_writes = (
        dict(checkpoint["written"]) if checkpoint.get("run") == run_id else {}
    )

    def save_checkpoint() -> None:
        with store.transaction() as txn:
            txn.notes["unfinished_run"] = {
                "run": run_id,
                "written": dict(completed_writes),
            }

    save_checkpoint()
    outcomes, aborted = [], False
    for step_number, step in enumerate(steps, start=1):
        if aborted:
            count, outcome = None, SKIPPED
        elif step.name in completed_writes:
            count = completed_writes[step.name]
            outcome = PASSED
        else:
            count, outcome = _execute_step(step)
            aborted = outcome == FAILED and step.role is not StepRole.TEST
            if outcome == PASSED and step.role is StepRole.WRITE:
                completed_writes[step.name] = count
                save_checkpoint()
        log.info("%s: %s %s (%s)", run_id, step.name, outcome, count)
        outcomes.append(StepOutcome(step_number, step.name, count, outcome))

    report = RunReport(run_id, tuple(outcomes))
    with store.transaction() as txn:
        txn.notes.update(
            unfinished_run=None, last_run={**asdict(report), "passed": report.passed}
        )
    return report


def _execute_step(step: Step) -> tuple[int | None, str]:
    try:
        count = step.run()
    except ChecksFailed as error:
        log.error("%s: %s", step.name, error)
        return None, FAILED
    if count == 0 or step.role in (StepRole.WRITE, StepRole.ACTION):
        return count, PASSED
    return count, WARNED if step.role is StepRole.ADVICE else FAILED

import random
import re

import pytest

from branchtally.llm import corpus


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


@pytest.fixture
def no_python_tasks(monkeypatch):
    """Fail if any DataFrame materialized by the operator under test runs Python on the executors."""
    original_stash = corpus.stash

    def check_plan_and_stash(df, label):
        assert not re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().optimizedPlan().toString()
        )
        return original_stash(df, label)

    monkeypatch.setattr(corpus, "stash", check_plan_and_stash)


@pytest.fixture
def stored(monkeypatch) -> dict:
    """Capture the latest scratch table written for each label by the operator under test."""
    tables, original_stash = {}, corpus.stash

    def stash_and_capture(df, label):
        tables[label] = original_stash(df, label)
        return tables[label]

    monkeypatch.setattr(corpus, "stash", stash_and_capture)
    return tables

"""Registry of named queries: every public function defined in a package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "serving", "quality", "jobs", "streaming", "analytics", "scoring")


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return queries by name. Each takes a session, a data directory and optional arguments such as ``run_date``."""
    modules = (import_module(f"branchtally.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

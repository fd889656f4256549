"""Checks that YAML files declare, so that adding one takes no change of code.

A file may use two forms, which ``docs/declarations.md`` describes: ``tests`` under the tables and columns of
``sources`` or ``models``, and lines like ``missing_count(city) = 0`` under ``checks for <table>``. All checks of all
files run in one plan, which shares its scans and its key shuffle just as the built-in suites do.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from branchtally.operators import checks as rules
from branchtally.operators.checks import Check, Reader, Rule, run_checks
from branchtally.operators.history import VALID_FROM, VALID_TO
from branchtally.sources.yaml_files import (
    entries,
    identifier,
    read_mapping,
    table_name,
    value_texts,
)

FEED_CHECKS = Path(__file__).with_name("feed_checks.yml")

# Other names that files use for the kinds of check and for their options.
KIND_NAMES = {
    "unique_combination_of_columns": "unique_combination",
    "no_overlapping_scd2_windows": "no_overlap",
    "missing_count": "missing",
    "duplicate_count": "duplicate",
    "invalid_count": "invalid",
    "min": "minimum",
}
OPTION_NAMES = {
    "valid values": "values",
    "valid regex": "pattern",
    "filter": "where",
    "business_key": "columns",
    "column_name": "columns",
}
REMARKS = ("name", "description")
SECONDS = {"s": 1, "m": 60, "h": 3_600, "d": 86_400}

# Observed values have two decimals, so a bound that is moved by this much changes between strict and inclusive.
HALF_A_CENT = 0.005

_LINE = re.compile(r"(\w+)\(([^()]*)\)\s*(.+)")
_LIMIT = re.compile(r"(<=|>=|<|>|=)\s*(-?[0-9]+(?:\.[0-9]{1,2})?)([smhd]?)")


def run_check_files(
    read: Reader, paths: Iterable[str | Path], scan_time: datetime
) -> DataFrame:
    """One row per declared check, with what it ``observed`` and whether it ``passed``. A failure stops no other.

    An unknown kind, option, table or column, or a filter that is not valid SQL, raises ``ValueError`` before any row
    is read.
    """
    declared = Declarations(read, scan_time)
    checks = [check for path in paths for check in declared.checks_in(path)]
    if not checks:
        raise ValueError("no check is declared")
    try:
        return run_checks(declared.table, checks).drop("rows_tested")
    except AnalysisException as error:
        raise ValueError(
            f"a declared check cannot be run: {error.getMessage()}"
        ) from error


class Declarations:
    """Turns declarations into checks, making sure that the tables and columns which they name exist."""

    def __init__(self, read: Reader, scan_time: datetime):
        self._read = cache(read)
        # Each kind's parameters are the columns that it takes and the options that a file may give it.
        self._kinds: Mapping[str, Callable[..., Rule]] = {
            "not_null": rules.not_null,
            "missing": rules.not_null,
            "unique": rules.unique,
            "unique_combination": rules.unique_combination,
            "duplicate": lambda *columns: (
                rules.unique_combination if columns[1:] else rules.unique
            )(*columns),
            "accepted_values": lambda column, *, values: rules.accepted_values(
                column, value_texts(values)
            ),
            "invalid": _invalid,
            "relationships": self._relationship,
            "no_overlap": lambda key, *, valid_from=VALID_FROM, valid_to=VALID_TO: rules.no_overlap(
                key,
                identifier(valid_from, "a column"),
                identifier(valid_to, "a column"),
            ),
            "minimum": lambda column: rules.minimum(column, 0),
            "freshness": lambda column: rules.fresh(column, scan_time, timedelta(0)),
        }

    def table(self, name: str) -> DataFrame:
        try:
            return self._read(name)
        except (KeyError, AnalysisException) as error:
            raise ValueError(f"unknown table {name!r}") from error

    def checks_in(self, path: str | Path) -> list[Check]:
        try:
            return [
                self._check(*declaration)
                for declaration in _declarations(read_mapping(path))
            ]
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from error

    def _check(self, table: str, kind: str, given: Mapping) -> Check:
        kind = KIND_NAMES.get(kind, kind)
        if kind not in self._kinds:
            raise ValueError(
                f"unknown kind of check {kind!r}; choose from {', '.join(self._kinds)}"
            )
        options = {
            OPTION_NAMES.get(name, name): value
            for name, value in given.items()
            if name not in REMARKS
        }
        named = options.pop("columns", None)
        where = options.pop("where", None)
        limit = options.pop("passes", None)
        columns = [
            self._column(table, name)
            for name in (named if isinstance(named, list) and named else [named])
        ]
        try:
            inspect.signature(self._kinds[kind]).bind(*columns, **options)
        except TypeError as error:
            raise ValueError(f"{kind} of {table}.{columns[0]}: {error}") from error
        if kind == "freshness" and limit is None:
            raise ValueError(
                f"freshness of {table}.{columns[0]} needs a limit, like passes: '< 2d'"
            )
        rule = self._kinds[kind](*columns, **options)
        return Check(
            table,
            kind,
            columns[0],
            rule if limit is None else _limited(rule, str(limit)),
            where,
        )

    def _column(self, table: str, name: object) -> str:
        if identifier(name, "a column") not in self.table(table).columns:
            raise ValueError(f"unknown column {table}.{name}")
        return name

    def _relationship(self, column: str, *, to: str, field: str) -> Rule:
        return rules.references(
            column, table_name(to), self._column(table_name(to), field)
        )


def _invalid(
    column: str, *, values: Sequence | None = None, pattern: str | None = None
) -> Rule:
    if (values is None) == (pattern is None):
        raise ValueError(f"the validity of {column} needs either values or a pattern")
    if values is None:
        return rules.fits_pattern(column, str(pattern))
    return rules.listed_rows(column, value_texts(values))


def _limited(rule: Rule, limit: str) -> Rule:
    if not (parts := _LIMIT.fullmatch(limit.strip())):
        raise ValueError(f"{limit!r} is not a limit like '= 0', '>= 0.5' or '< 2d'")
    bound = float(parts[2]) * SECONDS.get(parts[3], 1)
    above = bound + HALF_A_CENT
    ranges = {
        "<": (None, bound),
        "<=": (None, above),
        "=": (bound, above),
        ">=": (bound, None),
        ">": (above, None),
    }
    at_least, below = ranges[parts[1]]
    return replace(rule, at_least=at_least, below=below)


def _declarations(document: dict) -> Iterator[tuple[str, str, dict]]:
    """Each check of a file as its table, its kind and its options."""
    tables = [
        table
        for source in entries(document, "sources")
        for table in entries(source, "tables")
    ]
    for table in (*tables, *entries(document, "models")):
        columns = (
            (column, {"columns": column.get("name")})
            for column in entries(table, "columns")
        )
        for owner, subject in ((table, {}), *columns):
            for kind, options in _items(owner.get("tests"), owner.get("data_tests")):
                yield table_name(table.get("name")), kind, subject | options
    for heading in document.keys() - {"version", "sources", "models"}:
        if not str(heading).startswith("checks for "):
            raise ValueError(f"unknown section {heading!r}")
        for line, options in _items(document[heading]):
            if not (parts := _LINE.fullmatch(line)):
                raise ValueError(
                    f"{line!r} is not a check like 'missing_count(city) = 0'"
                )
            subject = {
                "columns": [name.strip() for name in parts[2].split(",")],
                "passes": parts[3],
            }
            yield table_name(heading.removeprefix("checks for ")), parts[
                1
            ], subject | options


def _items(*lists: object) -> Iterator[tuple[str, dict]]:
    """Entries that are a bare name, or a name with options. These may be nested under ``arguments`` or ``config``."""
    for listed in filter(None, lists):
        for item in listed if isinstance(listed, list) else [listed]:
            match list(item.items()) if isinstance(item, dict) else item:
                case str(name) | [(str(name), None)]:
                    yield name, {}
                case [(str(name), {**options})]:
                    arguments, config = (
                        options.pop(nest, None) or {}
                        for nest in ("arguments", "config")
                    )
                    yield name, {**arguments, **config, **options}
                case _:
                    raise ValueError(f"{item!r} is not a check")

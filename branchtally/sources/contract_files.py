"""Table contracts stored as versioned YAML files, and the schema changes that each version bump allows.

A file has a ``contract_version`` like ``1.2.0``, a ``schema``, a ``table`` and ``columns``. Each column maps its name
to a ``physical_type`` and optionally ``nullable`` (true by default), ``unique``, ``enum`` and ``renamed_from``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql.types import DataType, DecimalType, DoubleType, IntegerType, ShortType

from branchtally.sources.schemas import (
    DATE_TYPE,
    BOOLEAN_TYPE,
    ID_TYPE,
    TIMESTAMP_TYPE,
    MONEY_TYPE,
    TEXT_TYPE,
    Field,
    TableSpec,
)
from branchtally.sources.yaml_files import (
    validate_identifier,
    parse_mapping,
    to_spark_strings,
)

# Spark and PostgreSQL type names. A decimal or numeric without a precision defaults to MONEY_TYPE.
PHYSICAL_TYPES = {
    "boolean": BOOLEAN_TYPE,
    "smallint": ShortType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "bigint": ID_TYPE,
    "double": DoubleType(),
    "decimal": MONEY_TYPE,
    "numeric": MONEY_TYPE,
    "string": TEXT_TYPE,
    "text": TEXT_TYPE,
    "varchar": TEXT_TYPE,
    "date": DATE_TYPE,
    "timestamp": TIMESTAMP_TYPE,
    "timestamptz": TIMESTAMP_TYPE,
}

MINOR, MAJOR = "minor", "major"


class ContractViolation(ValueError):
    """Raised when a contract or load introduces a change without the required version bump."""


@dataclass(frozen=True)
class Contract:
    """A table spec and the previous name of each renamed column. ``spec.system`` holds the file's ``schema`` value."""

    spec: TableSpec
    renamed_from: Mapping[str, str]
    text: str = field(compare=False, repr=False)

    @classmethod
    def read(cls, path: str | Path) -> Contract:
        return cls.parse(Path(path).read_text(encoding="utf-8"), path)

    @classmethod
    def parse(cls, text: str, source: str | Path = "the contract") -> Contract:
        """Parse a contract from YAML. Raises ``ValueError`` if a required key is missing or a value is malformed."""
        match parse_mapping(text, source):
            case {
                "contract_version": str(version),
                "schema": schema,
                "table": table,
                "columns": {**columns},
            }:
                if not re.fullmatch(r"(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*)){2}", version):
                    raise ValueError(
                        f"the version of {source} must be like 1.0.0, not {version!r}"
                    )
                fields = tuple(
                    _parse_field(name, config) for name, config in columns.items()
                )
                spec = TableSpec(
                    validate_identifier(table, "a table"),
                    validate_identifier(schema, "a schema"),
                    fields,
                    version=version,
                )
                renames = {
                    name: config["renamed_from"]
                    for name, config in columns.items()
                    if "renamed_from" in config
                }
                return cls(spec, renames, text)
        raise ValueError(
            f"{source} needs a contract_version, a schema, a table and columns"
        )

    @property
    def table(self) -> str:
        return f"{self.spec.system}.{self.spec.name}"

    @property
    def version(self) -> tuple[int, ...]:
        return tuple(map(int, self.spec.version.split(".")))

    def origin_of(self, column: str, previous: Contract) -> str | None:
        """Return the column's name in the previous contract, or ``None`` if it did not exist."""
        return next(
            (
                name
                for name in (column, self.renamed_from.get(column))
                if name in previous.spec.columns
            ),
            None,
        )

    def require_to_follow(self, previous: Contract) -> None:
        """Raise ``ContractViolation`` on a downgrade, or listing the column changes that need a larger version bump."""
        error_prefix = f"{self.table} cannot go from {previous.spec.version} to {self.spec.version}"
        if self.version < previous.version:
            raise ContractViolation(f"{error_prefix}: versions must not go back")
        is_bumped = {
            MAJOR: self.version[0] > previous.version[0],
            MINOR: self.version[:2] > previous.version[:2],
        }
        violations = (
            (level, change)
            for level, change in self.changes(previous)
            if not is_bumped[level]
        )
        if details := "; ".join(
            f"{change}, which needs a {level} version" for level, change in violations
        ):
            raise ContractViolation(f"{error_prefix}: {details}")

    def changes(self, previous: Contract) -> Iterator[tuple[str, str]]:
        """Yield ``(required bump, description)`` per change. Changes that may break readers or stored rows are major."""
        for name in previous.spec.columns:
            if name not in self.spec.columns:
                yield MAJOR, f"{name} is {'renamed' if name in self.renamed_from.values() else 'dropped'}"
        for new in self.spec.fields:
            if new.name not in previous.spec.columns:
                yield (
                    (MAJOR, f"{new.name} is new and required")
                    if new.required
                    else (MINOR, f"{new.name} is new")
                )
                continue
            old = previous.spec.field(new.name)
            if old.data_type != new.data_type:
                yield MAJOR, f"{new.name} becomes {new.data_type.simpleString()}"
            elif (old.required, old.unique) != (new.required, new.unique):
                yield MAJOR, f"{new.name} changes in being required or unique"
            elif _is_more_restrictive(new, old):
                yield MAJOR, f"{new.name} admits fewer values"
            elif _is_more_restrictive(old, new):
                yield MINOR, f"{new.name} admits more values"


def _is_more_restrictive(candidate: Field, baseline: Field) -> bool:
    narrows_enum = candidate.allowed and not (
        baseline.allowed and set(baseline.allowed) <= set(candidate.allowed)
    )
    narrows_length = candidate.max_length and not (
        baseline.max_length and baseline.max_length <= candidate.max_length
    )
    return bool(narrows_enum or narrows_length)


def _parse_field(name: object, config: object) -> Field:
    name = validate_identifier(name, "a column")
    match (
        {"nullable": True, "unique": False, "enum": []} | config
        if isinstance(config, dict)
        else config
    ):
        case {
            "physical_type": str(type_name),
            "nullable": bool(nullable),
            "unique": bool(unique),
            "enum": [*allowed],
        }:
            data_type, max_length = _parse_physical_type(type_name)
            return Field(
                name,
                data_type,
                not nullable,
                unique,
                max_length,
                to_spark_strings(allowed) if allowed else (),
            )
    raise ValueError(
        f"{name} needs a physical_type; nullable and unique are true or false, and enum is a list"
    )


def _parse_physical_type(type_name: str) -> tuple[DataType, int | None]:
    """Return the Spark data type and, for string types, the maximum length if one is declared."""
    parts = re.fullmatch(
        r"([a-z]+)(?:\(([1-9][0-9]*)(?:,([0-9]+))?\))?",
        type_name.lower().replace(" ", ""),
    )
    if parts and (data_type := PHYSICAL_TYPES.get(parts[1])):
        size = int(parts[2] or 0)
        scale = int(parts[3] or 0)
        if not size:
            return data_type, None
        if data_type == TEXT_TYPE and not parts[3]:
            return TEXT_TYPE, size
        if data_type == MONEY_TYPE and scale <= size <= 38:
            return DecimalType(size, scale), None
    raise ValueError(f"unknown physical_type {type_name!r}")

"""Helpers for parsing the YAML files that define views, checks, metrics and contracts."""

from __future__ import annotations

import json
import re
from collections import Counter
from pathlib import Path

try:
    import yaml
except ImportError:
    # Without PyYAML, files must use the JSON-compatible subset of YAML.
    yaml = None


def parse_mapping(text: str, source: str | Path) -> dict:
    """Parse a YAML mapping. Raises ``ValueError`` if the text is invalid, is not a mapping or has duplicate keys."""
    try:
        document = (
            _parse_yaml(text)
            if yaml
            else json.loads(text, object_pairs_hook=_build_unique_key_dict)
        )
    except ValueError as error:
        raise ValueError(f"{source} is not valid YAML: {error}") from error
    if not isinstance(document, dict):
        raise ValueError(f"{source} must hold a mapping")
    return document


def _parse_yaml(text: str) -> object:
    class StrictLoader(yaml.SafeLoader):
        def construct_mapping(self, node: yaml.MappingNode, deep: bool = False) -> dict:
            _build_unique_key_dict(
                [(str(key.value), value) for key, value in node.value]
            )
            return super().construct_mapping(node, deep)

    try:
        return yaml.load(text, StrictLoader)
    except yaml.YAMLError as error:
        raise ValueError(error) from error


def _build_unique_key_dict(pairs: list[tuple[str, object]]) -> dict:
    if duplicate_keys := [
        key for key, count in Counter(key for key, _ in pairs).items() if count > 1
    ]:
        raise ValueError(f"the key {duplicate_keys[0]!r} is repeated")
    return dict(pairs)


def read_mapping(path: str | Path) -> dict:
    return parse_mapping(Path(path).read_text(encoding="utf-8"), path)


def validate_identifier(value: object, object_type: str) -> str:
    """Return ``value`` if it is an identifier that is safe to interpolate into SQL, or raise ``ValueError``."""
    if not (isinstance(value, str) and value.isascii() and value.isidentifier()):
        raise ValueError(f"{value!r} cannot be the name of {object_type}")
    return value


def table_name(reference: object) -> str:
    """Extract the table name from ``name``, ``schema.name``, ``ref('name')`` or ``source('system', 'name')``."""
    match = re.fullmatch(
        r"""(?:\w+\.)?(\w+)|(?:ref|source)\((?:.*,)?\s*['"](\w+)['"]\s*\)""",
        str(reference or ""),
    )
    return validate_identifier(match[1] or match[2] if match else reference, "a table")


def to_spark_strings(values: object) -> tuple[str, ...]:
    """Format a non-empty list of values the way Spark casts them to strings."""
    if not (isinstance(values, list) and values):
        raise ValueError(f"{values!r} is not a list of values")
    return tuple(
        str(value).lower() if isinstance(value, bool) else str(value)
        for value in values
    )


def entries(parent: dict, key: str) -> list[dict]:
    """Return the list of mappings under ``key``, or an empty list if the key is missing."""
    items = parent.get(key) or []
    if not (isinstance(items, list) and all(isinstance(item, dict) for item in items)):
        raise ValueError(f"{key} must be a list of mappings, not {items!r}")
    return items

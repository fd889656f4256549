"""Serving views defined in YAML, so that adding a view requires no code change.

The file specifies a ``source`` by ``schema`` and ``table``, and lists ``artifacts``, each with a ``name``, ``sql`` and
an optional ``type``, which must be ``view``. In the SQL, ``{source_relation}`` is a placeholder for the source table.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from branchtally.serving.views import View, publish_views
from branchtally.sources.catalog import qualify_name
from branchtally.sources.yaml_files import read_mapping

SEMANTIC_SCHEMA = "semantic"
CLAIM_VIEWS_PATH = Path(__file__).with_name("claim_views.yml")


@dataclass(frozen=True)
class ViewConfig:
    schema: str
    table: str
    views: tuple[View, ...]

    @classmethod
    def read(cls, path: str | Path) -> ViewConfig:
        """Load a YAML view config. Raises ``ValueError`` if the file lacks a source or a list of artifacts."""
        match read_mapping(path):
            case {
                "source": {"schema": str(schema), "table": str(table)},
                "artifacts": [*listed],
            } if (
                schema and table
            ):
                return cls(schema, table, tuple(map(_parse_view, listed)))
        raise ValueError(
            f"{path} needs a source with a schema and a table, and a list of artifacts"
        )

    def publish(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Create or replace the views in file order. Nothing is published if any definition is invalid."""
        return publish_views(
            spark, qualify_name(self.table, self.schema), self.views, SEMANTIC_SCHEMA
        )


def _parse_view(artifact: object) -> View:
    match artifact:
        case {"name": str(name), "sql": str(query), **others}:
            return View(
                name,
                query.replace("{source_relation}", "{source}"),
                others.get("type", "view"),
            )
    raise ValueError(f"an artifact needs a name and sql: {artifact}")

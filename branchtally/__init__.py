"""A PySpark data warehouse for lending and insurance: ingestion, identity resolution, history, KPIs and validation."""

__version__ = "0.1.0"

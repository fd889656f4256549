"""Build small input tables. All people, IDs and contact details in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from branchtally.sources.schemas import EXPORT_SPECS, FEED_SPECS, LANDING_SPECS

TABLE_SPECS = LANDING_SPECS | FEED_SPECS | EXPORT_SPECS


def utc(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


LOADS = FIRST_LOAD, SECOND_LOAD, THIRD_LOAD = tuple(
    utc(f"2026-{month:02}-10 23:59:59") for month in (1, 2, 3)
)
EARLY_TIMESTAMP = utc("2020-01-01")


def branch(branch_id=1, loaded_at=FIRST_LOAD, **values) -> dict:
    defaults = {"branch_name": "Main", "city": "Aston", "opened_at": EARLY_TIMESTAMP}
    return {"branch_id": branch_id, "loaded_at": loaded_at, **defaults, **values}


def customer(customer_id=1, loaded_at=FIRST_LOAD, **values) -> dict:
    defaults = {
        "phone_number": f"1{customer_id}",
        "full_name": "Ann Lee",
        "primary_branch_id": 1,
        "created_at": EARLY_TIMESTAMP,
    }
    return {"customer_id": customer_id, "loaded_at": loaded_at, **defaults, **values}


def holder(policy_holder_id=1, loaded_at=FIRST_LOAD, **values) -> dict:
    defaults = {
        "phone_number": f"2{policy_holder_id}",
        "full_name": "Ann Lee",
        "created_at": EARLY_TIMESTAMP,
    }
    return {
        "policy_holder_id": policy_holder_id,
        "loaded_at": loaded_at,
        **defaults,
        **values,
    }


def loan(loan_id=1, **values) -> dict:
    defaults = {
        "customer_id": 1,
        "branch_id": 1,
        "principal_amount": Decimal(100),
        "status": "active",
    }
    dates = {
        "disbursement_date": date(2026, 2, 1),
        "created_at": EARLY_TIMESTAMP,
        "loaded_at": THIRD_LOAD,
    }
    return {"loan_id": loan_id, **defaults, **dates, **values}


def repayment(repayment_id=1, **values) -> dict:
    defaults = {
        "loan_id": 1,
        "amount": Decimal(10),
        "paid_at": utc("2026-03-01 12:00"),
        "status": "completed",
    }
    return {"repayment_id": repayment_id, "loaded_at": THIRD_LOAD, **defaults, **values}


def policy(policy_id=1, **values) -> dict:
    defaults = {
        "policy_holder_id": 1,
        "product_type": "home",
        "premium_amount": Decimal(50),
        "status": "active",
    }
    dates = {
        "coverage_start_date": date(2026, 2, 1),
        "coverage_end_date": date(2026, 2, 28),
        "loaded_at": THIRD_LOAD,
    }
    return {
        "policy_id": policy_id,
        "policy_number": f"P{policy_id}",
        **defaults,
        **dates,
        **values,
    }


def claim(claim_id=1, **values) -> dict:
    defaults = {
        "policy_id": 1,
        "claim_amount": Decimal(100),
        "status": "open",
        "filed_at": utc("2026-02-15 09:00"),
    }
    return {"claim_id": claim_id, "loaded_at": THIRD_LOAD, **defaults, **values}


def write_table(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(TABLE_SPECS[table_name].schema)
        ),
        path,
    )


def write_tables(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every table in ``TABLE_SPECS`` as Parquet. Tables not provided are written empty."""
    for table_name in TABLE_SPECS | tables:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(output_dir)


def create_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)

"""Loads with versioned contracts: the changes each version bump allows, and reading old loads with newer schemas."""

import json
from decimal import Decimal
from itertools import count

import pytest

from branchtally.jobs.versioned_landing import (
    LoadResult,
    land_load,
    read_table,
    register_table,
)
from branchtally.sources.contract_files import Contract, ContractViolation
from branchtally.sources.store import Transaction
from tests.plans import get_scan_metric
from tests.tables import create_df, collect_sorted_rows

TABLE = "staging.fees"
CONTRACT_COLUMNS = {
    "id": {"physical_type": "integer", "nullable": False, "unique": True},
    "fee": {"physical_type": "numeric(5, 2)"},
    "kind": {"physical_type": "varchar(5)", "enum": ["late", "setup", "transfer"]},
}
NOTE_COLUMN_SPEC = {"physical_type": "text"}


def declared(version: str, **overrides) -> dict:
    columns = {
        name: spec for name, spec in (CONTRACT_COLUMNS | overrides).items() if spec
    }
    return {
        "contract_version": version,
        "schema": "staging",
        "table": "fees",
        "owner": "ignored",
        "columns": columns,
    }


@pytest.fixture
def land(spark, store, tmp_path):
    file_counter = count()

    def load_with_contract(contract: dict, schema: str, *rows: tuple) -> LoadResult:
        contract_path = tmp_path / f"contract-{next(file_counter)}.yml"
        contract_path.write_text(json.dumps(contract))
        return land_load(create_df(spark, schema, rows), contract_path, store)

    return load_with_contract


def test_loads_from_four_contract_versions_read_as_one_table(store, land):
    first_load = (
        declared("1.0.0"),
        "id int, fee decimal(5,2), kind string",
        (1, Decimal("1.50"), "late"),
    )
    land(*first_load)
    initial_files = set(read_table(store.state(), TABLE).inputFiles())
    land(
        declared("1.1.0", note=NOTE_COLUMN_SPEC),
        "id int, note string, undeclared int",
        (2, "hi", 0),
    )
    v2_columns = {
        "id": CONTRACT_COLUMNS["id"] | {"physical_type": "bigint"},
        "fee": None,
        "kind": None,
        "note": NOTE_COLUMN_SPEC,
    }
    v2_columns["charge"] = {"physical_type": "decimal(9,2)", "renamed_from": "fee"}
    land(
        declared("2.0.0", **v2_columns),
        "id long, charge decimal(9,2)",
        (2**40, Decimal(5000)),
    )
    land(
        declared("2.1.0", **v2_columns | {"kind": NOTE_COLUMN_SPEC}),
        "id long, kind string",
        (4, "other"),
    )

    fees_df = read_table(store.state(), TABLE)
    assert fees_df.dtypes[1:] == [
        ("id", "bigint"),
        ("kind", "string"),
        ("note", "string"),
        ("charge", "decimal(9,2)"),
    ]
    assert collect_sorted_rows(fees_df) == [
        ("1.0.0", 1, None, None, Decimal("1.50")),
        ("1.1.0", 2, None, "hi", None),
        ("2.0.0", 2**40, None, None, 5000),
        ("2.1.0", 4, "other", None, None),
    ]
    assert initial_files < set(fees_df.inputFiles())
    assert collect_sorted_rows(read_table(store.state(), TABLE, version="1.0.0")) == [
        ("1.0.0", *first_load[2])
    ]

    tables_before = store.state().tables
    assert land(*first_load) == LoadResult(TABLE, 1, 0, is_repeat=True)
    with pytest.raises(ContractViolation, match="must not go back"):
        land(*first_load[:2], (5, None, None))
    assert store.state().tables == tables_before


def test_registered_table_exposes_all_contract_versions_to_sql(spark, store, land):
    for fee_id in (1, 2, 3):
        land(
            declared("1.0.0"),
            "id int, fee int, kind string",
            (fee_id, fee_id, "late" if fee_id < 3 else "other"),
        )
    register_table(store.state(), TABLE)
    charge_spec = {"physical_type": "decimal(9,2)", "renamed_from": "fee"}
    land(
        declared("2.0.0", fee=None, charge=charge_spec, order=NOTE_COLUMN_SPEC),
        "id int, charge int, order string",
        (4, 5000, "x"),
    )
    assert spark.newSession().table(TABLE).count() == 2
    register_table(store.state(), TABLE)

    new_session = spark.newSession()
    assert new_session.table(TABLE).dtypes == read_table(store.state(), TABLE).dtypes
    assert collect_sorted_rows(new_session.table(TABLE)) == [
        ("1.0.0", 1, "late", 1, None),
        ("1.0.0", 2, "late", 2, None),
        ("2.0.0", 4, None, 5000, "x"),
    ]
    quarantine_df = new_session.table(f"{TABLE}_quarantine")
    assert collect_sorted_rows(quarantine_df, "id", "charge", "quarantine_reason") == [
        (3, 3, "unlisted_value: kind")
    ]
    assert (
        get_scan_metric(
            new_session.sql(f"SELECT id FROM {TABLE} WHERE contract_version = '1.0.0'"),
            "numPartitions",
        )
        == 3
    )


def test_invalid_rows_are_quarantined_with_raw_values_and_reason(store, land):
    # Synthetic string values; all rows except the first two are deliberately invalid.
    rows = [
        ("1", "2.5", "late"),
        ("2", None, None),
        ("3.5", "1", None),
        (None, "1", None),
        ("4", "1000", None),
    ]
    rows += [
        ("5", "1", "Late"),
        ("6", "1", "transfer"),
        ("7", "1", None),
        ("7", "2", None),
    ]
    assert land(
        declared("1.0.0"), "id string, fee string, kind string", *rows
    ) == LoadResult(TABLE, 2, 7, False)
    assert collect_sorted_rows(read_table(store.state(), TABLE), "id", "fee") == [
        (1, Decimal("2.50")),
        (2, None),
    ]
    quarantined_rows = collect_sorted_rows(
        read_table(store.state(), TABLE, quarantine=True),
        "quarantine_reason",
        "as_given",
    )
    assert [
        (reason, json.loads(raw_json).get("id"))
        for reason, raw_json in quarantined_rows
    ] == [
        ("missing_value: id", None),
        *[("repeated_value: id", "7")] * 2,
        ("too_long: kind", "6"),
        ("unlisted_value: kind", "5"),
        ("wrong_type: fee", "4"),
        ("wrong_type: id", "3.5"),
    ]


def test_rejected_or_failed_load_leaves_table_unchanged(
    store, land, tmp_path, monkeypatch
):
    land(declared("1.0.0"), "id int", (1,))
    before = set(tmp_path.rglob("*.parquet")), store.state().notes
    with pytest.raises(ContractViolation, match="fee is dropped"):
        land(declared("1.1.0", fee=None), "id int", (2,))
    with pytest.raises(ContractViolation, match="lacks id"):
        land(declared("1.0.0"), "fee int", (2,))
    original_append = Transaction.append
    monkeypatch.setattr(
        Transaction, "append", lambda *args: original_append(*args) and 1 / 0
    )
    with pytest.raises(ZeroDivisionError):
        land(declared("2.0.0", fee=None), "id int", (2,))
    assert (set(tmp_path.rglob("*.parquet")), store.state().notes) == before


@pytest.mark.parametrize(
    "change, needs, complaint",
    [
        ({"note": NOTE_COLUMN_SPEC}, "1.3.0", "note is new"),
        (
            {"kind": CONTRACT_COLUMNS["kind"] | {"enum": []}},
            "1.10.0",
            "kind admits more",
        ),
        (
            {"note": NOTE_COLUMN_SPEC | {"nullable": False}},
            "2.0.0",
            "note is new and required",
        ),
        ({"fee": None}, "2.0.0", "fee is dropped"),
        (
            {"fee": None, "charge": CONTRACT_COLUMNS["fee"] | {"renamed_from": "fee"}},
            "2.0.0",
            "fee is renamed",
        ),
        (
            {"fee": {"physical_type": "numeric"}},
            "2.0.0",
            r"fee becomes decimal\(14,2\)",
        ),
        ({"id": {"physical_type": "int"}}, "2.0.0", "id changes in being required"),
        (
            {"kind": CONTRACT_COLUMNS["kind"] | {"enum": ["late", "other"]}},
            "2.0.0",
            "kind admits fewer",
        ),
        (
            {"kind": CONTRACT_COLUMNS["kind"] | {"physical_type": "varchar(4)"}},
            "2.0.0",
            "kind admits fewer",
        ),
    ],
)
def test_schema_change_requires_matching_version_bump(change, needs, complaint):
    previous = Contract.parse(json.dumps(declared("1.2.0")))
    versions = ["1.2.0", "1.2.1", "1.3.0"]
    Contract.parse(json.dumps(declared(needs, **change))).require_to_follow(previous)
    for insufficient_version in versions if needs == "2.0.0" else versions[:2]:
        with pytest.raises(ContractViolation, match=complaint):
            Contract.parse(
                json.dumps(declared(insufficient_version, **change))
            ).require_to_follow(previous)


@pytest.mark.parametrize(
    "flaw",
    [
        *(
            {field: None}
            for field in ("contract_version", "schema", "table", "columns")
        ),
        {"contract_version": "1.0"},
        {"table": "../fees"},
        {"columns": {}},
        {"columns": {"id": {"nullable": False}}},
        {"columns": {"id": {"physical_type": "date(3)"}}},
        {"columns": {"id": {"physical_type": "int", "nullable": "never"}}},
    ],
)
def test_invalid_contract_is_rejected(flaw):
    with pytest.raises(ValueError):
        Contract.parse(json.dumps(declared("1.0.0") | flaw))

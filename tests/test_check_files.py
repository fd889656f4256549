"""Tests for YAML data quality checks: check types, options, config validation and parity with built-in suites."""

import json
from collections import defaultdict

import pytest

from branchtally.clock import DEFAULT_RUN_DATE, load_stamp
from branchtally.functions.text import EMAIL_PATTERN
from branchtally.jobs.build import build
from branchtally.plans.mart import GRAIN
from branchtally.plans.warehouse import MART, TableCatalog
from branchtally.quality import suites
from branchtally.quality.check_files import run_check_files
from branchtally.sources.schemas import LANDING_SPECS
from tests.tables import create_df, collect_sorted_rows, utc

SCAN_TIME = load_stamp(DEFAULT_RUN_DATE)

VISIT_CHECKS = """
models:
  - name: visits
    data_tests:
      - no_overlap: {columns: room, valid_from: came, valid_to: went}
    columns:
      - name: room
        tests:
          - unique: {config: {where: went IS NULL}}
          - relationships: {arguments: {to: "ref('rooms')", field: id}, where: fee > 0}
      - name: came
        tests:
          - freshness: {passes: <= 36h}

checks for hotel.visits:
  - missing_count(went) <= 1
  - duplicate_count(room, fee) = 1
  - min(fee) > 0
  - invalid_count(guest) < 2: {valid regex: '^[A-Z]\\w+$'}
"""


@pytest.fixture
def run(tmp_path):
    def write_and_run_checks(read_table, *documents):
        for i, document in enumerate(documents):
            (tmp_path / f"{i}.yml").write_text(
                document if isinstance(document, str) else json.dumps(document)
            )
        return run_check_files(
            read_table,
            [tmp_path / f"{i}.yml" for i in range(len(documents))],
            SCAN_TIME,
        )

    return write_and_run_checks


@pytest.fixture
def hotel(spark):
    visits = [
        (1, "Ann", 5, utc("2026-04-01"), utc("2026-04-05")),
        (1, "bo", 5, utc("2026-04-04"), None),
        (2, "Cy\n", 0, utc("2026-04-09 11:59:59"), None),
    ]
    return {
        "visits": create_df(
            spark,
            "room int, guest string, fee int, came timestamp, went timestamp",
            visits,
        ),
        "rooms": create_df(spark, "id long", [(1,)]),
    }.__getitem__


def test_applies_filters_and_thresholds_across_both_check_formats(run, hotel):
    assert collect_sorted_rows(run(hotel, VISIT_CHECKS).drop("table_name")) == [
        ("duplicate", "room", 1, True),
        ("freshness", "came", 36 * 3600, True),
        ("invalid", "guest", 2, False),
        ("minimum", "fee", 0, False),
        ("missing", "went", 2, False),
        ("no_overlap", "room", 1, False),
        ("relationships", "room", 0, True),
        ("unique", "room", 0, True),
    ]


@pytest.mark.parametrize(
    "sound, flawed, complaint",
    [
        ("unique:", "uniform:", "unknown kind of check 'uniform'"),
        ("missing_count", "row_count", "unknown kind"),
        ("name: visits", "name: stays", "unknown table 'stays'"),
        ("'rooms'", "'halls'", "unknown table 'halls'"),
        ("min(fee)", "min(price)", "unknown column visits.price"),
        ("field: id", "field: number", "unknown column rooms.number"),
        ("valid_to: went", "valid_to: left_at", "left_at"),
        ("fee > 0}", "price > 0}", "price"),
        ("fee > 0}", "fee > > 0}", "cannot be run"),
        ("valid regex", "valid length", "valid length"),
        ("{passes: <= 36h}", "{}", "needs a limit"),
        ("<= 36h", "about 36h", "not a limit"),
        ("checks for", "check for", "unknown section"),
        ("models:", "checks for hotel.visits: []\nmodels:", "is repeated"),
        ("models:", "models: [", "not valid YAML"),
    ],
)
def test_invalid_check_file_raises_error(run, hotel, sound, flawed, complaint):
    with pytest.raises(ValueError, match=complaint):
        run(hotel, VISIT_CHECKS.replace(sound, flawed))


def test_check_file_matches_builtin_source_tests(run, awkward):
    def generate_column_tests(spec, field):
        if field.name in (spec.id_column, *suites.ESSENTIAL_COLUMNS[spec.name]):
            yield "not_null"
        if field.unique:
            yield "unique"
        if field.allowed:
            yield {"accepted_values": {"values": field.allowed}}
        if parent := field.references:
            yield {
                "relationships": {
                    "to": f"source('landing', '{parent}')",
                    "field": LANDING_SPECS[parent].id_column,
                }
            }

    tables = [
        {
            "name": name,
            "tests": [{"unique_combination_of_columns": {"columns": spec.key}}]
            * spec.snapshot,
            "columns": [
                {"name": field.name, "tests": list(generate_column_tests(spec, field))}
                for field in spec.fields
            ],
        }
        for name, spec in LANDING_SPECS.items()
    ]
    assert collect_sorted_rows(
        run(awkward.read, {"sources": [{"tables": tables}]})
    ) == collect_sorted_rows(suites.run_source_tests(awkward))


def test_check_files_match_builtin_landing_scan(run, awkward):
    def generate_table_checks(spec):
        yield "freshness(loaded_at) < 2d"
        yield from [f"duplicate_count({', '.join(spec.key)}) = 0"] * spec.snapshot
        for field in spec.fields:
            validity_check = f"invalid_count({field.name}) = 0"
            yield from [f"missing_count({field.name}) = 0"] * field.required
            yield from [f"duplicate_count({field.name}) = 0"] * field.unique
            yield from [f"min({field.name}) >= 0"] * (field.name == spec.money_column)
            yield from [{validity_check: {"valid values": field.allowed}}] * bool(
                field.allowed
            )
            if field.name == "email":
                yield {
                    validity_check: {
                        "valid regex": EMAIL_PATTERN,
                        "filter": "email IS NOT NULL",
                    }
                }

    documents = (
        {f"checks for staging.{name}": list(generate_table_checks(spec))}
        for name, spec in LANDING_SPECS.items()
    )
    assert collect_sorted_rows(run(awkward.read, *documents)) == collect_sorted_rows(
        suites.scan_landing(awkward, SCAN_TIME)
    )


def test_check_file_matches_builtin_mart_tests(run, awkward, store):
    tests_by_model = defaultdict(list)
    for model, columns in suites.MART_KEYS.items():
        tests_by_model[model] += [
            {test_type: {"column_name": column}}
            for column in columns
            for test_type in ("unique", "not_null")
        ]
    tests_by_model[f"mart_{MART}"] = tests_by_model.pop(MART) + [
        {"not_null": {"column_name": column}} for column in GRAIN
    ]
    for fact, column, dimension in suites.MART_REFERENCES:
        foreign_key = {
            "column_name": column,
            "to": dimension,
            "field": suites.MART_KEYS[dimension][0],
        }
        tests_by_model[fact] += [
            {"not_null": {"column_name": column}},
            {"relationships": foreign_key},
        ]
    for model, history_spec in suites.HISTORY_SPECS.items():
        required_columns = (
            history_spec.key,
            "valid_from_ts",
            "is_current",
            "version_number",
        )
        tests_by_model[model] += [
            *({"not_null": {"columns": column}} for column in required_columns),
            {"accepted_values": {"column_name": "is_current", "values": [True, False]}},
            {"unique_combination": {"columns": [history_spec.key, "valid_from_ts"]}},
            {"no_overlapping_scd2_windows": {"business_key": history_spec.key}},
        ]
    warehouse = build(awkward, store, DEFAULT_RUN_DATE)
    warehouse.pin(
        "dim_branch",
        warehouse.dim_branch.union(warehouse.dim_branch).where("branch_id <> 1"),
    )
    actual_df = run(
        TableCatalog(warehouse).read,
        {
            "models": [
                {"name": name, "tests": model_tests}
                for name, model_tests in tests_by_model.items()
            ]
        },
    )
    expected_df = suites.run_mart_tests(warehouse).drop("rows_tested")
    assert collect_sorted_rows(
        actual_df.replace(f"mart_{MART}", MART)
    ) == collect_sorted_rows(expected_df)

"""Tests comparing the generic operators with brute-force implementations on random, skewed inputs."""

import random
from datetime import date, timedelta
from itertools import groupby, pairwise
from string import ascii_uppercase

import pytest
from pyspark.sql.functions import col

from branchtally.operators import checks
from branchtally.operators.components import connected_components
from branchtally.operators.history import HistorySpec
from branchtally.operators.intervals import merge_intervals
from branchtally.operators.joins import asof_join, version_spans
from branchtally.operators.matching import MatchRule, MatchWaterfall
from branchtally.operators.sequences import join_next_event, runs
from branchtally.operators.similarity import candidate_pairs, find_near_pairs
from tests.tables import create_df, sort_rows, collect_sorted_rows, utc


@pytest.fixture
def draw():
    return random.Random(7)


def timestamp_at_hour(hour: int):
    return utc("2026-01-01") + timedelta(hours=hour)


def test_waterfall_matches_lowest_ids_in_rule_order(spark, draw):
    def generate_records():
        keys = [None, "", *"abcdefgh"]
        return [
            (n, scope, *(draw.choice(keys) for _ in "xyz"))
            for n in range(60)
            for scope in (1, 2)
        ]

    left = generate_records()
    right = generate_records()
    rules = {"x": [2], "yz": [3, 4], "z": [4]}
    expected, unmatched = [], (set(left), set(right))
    for name, key_indices in rules.items():
        for key in {tuple(row[index] for index in (1, *key_indices)) for row in left}:
            groups = [
                [row for row in side if tuple(row[i] for i in (1, *key_indices)) == key]
                for side in unmatched
            ]
            if None not in key and all(groups):
                matched = [min(group, key=lambda row: row[0]) for group in groups]
                expected.append((key[0], matched[0][0], matched[1][0], name))
                for side, row in zip(unmatched, matched):
                    side.remove(row)

    waterfall = MatchWaterfall(
        "l", "r", "scope", tuple(MatchRule(name, tuple(name)) for name in rules)
    )
    columns = "long, scope int, x string, y string, z string"
    pairs_df = waterfall.pairs(
        create_df(spark, f"l {columns}", left), create_df(spark, f"r {columns}", right)
    )
    assert collect_sorted_rows(pairs_df) == sorted(expected)


@pytest.mark.parametrize("backdate", [False, True])
def test_asof_join_matches_latest_version_at_or_before_event(spark, draw, backdate):
    versions = [
        (key, timestamp_at_hour(start), f"{key}@{start}")
        for key in (None, 1, 2)
        for start in draw.sample(range(5, 30), 6)
    ]
    events = [
        (n, draw.choice([None, 1, 1, 2, 3]), timestamp_at_hour(draw.randrange(35)))
        for n in range(200)
    ] + [(200, 1, None)]

    def get_label_as_of(key, event_ts):
        key_versions = sorted(
            version[1:]
            for version in versions
            if version[0] == key and None not in (key, event_ts)
        )
        prior_labels = [label for start, label in key_versions if start <= event_ts]
        return (
            prior_labels[-1]
            if prior_labels
            else key_versions[0][1] if key_versions and backdate else None
        )

    history_df = create_df(
        spark, "key long, valid_from_ts timestamp, label string", versions
    )
    spans_df = version_spans(history_df, "key", ["label"], backdate=backdate)
    joined_df = asof_join(
        create_df(spark, "n int, key long, at timestamp", events),
        spans_df,
        "key",
        "at",
        "left",
    )
    assert collect_sorted_rows(joined_df, "n", "label") == [
        (n, get_label_as_of(key, event_ts)) for n, key, event_ts in events
    ]


def test_incremental_history_matches_full_rebuild(spark, draw):
    rows = [
        (key, timestamp_at_hour(load), draw.choice(["a", "a", "b", None]), load)
        for key in range(30)
        for load in range(7)
    ]
    snapshots_df = create_df(
        spark,
        "id long, loaded_at timestamp, value string, load int",
        draw.sample(rows, 150),
    )
    history = HistorySpec("id", "version_key", ("value",))
    existing_df = history.starts(snapshots_df.where("load < 4"))
    incremental_df = history.with_ends(
        existing_df.union(
            history.later_starts(existing_df, snapshots_df.where("load >= 4"))
        )
    )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(
        history.build(snapshots_df)
    )


def test_merge_intervals_returns_contiguous_date_ranges(spark, draw):
    def to_date(offset):
        return date(2026, 1, 1) + timedelta(offset)

    spans = [
        (start, start + draw.randint(-1, 4))
        for start in (draw.randrange(150) for _ in range(80))
    ]
    covered_days = {day for start, end in spans for day in range(start, end + 1)}
    starts = sorted(day for day in covered_days if day - 1 not in covered_days)
    ends = sorted(day for day in covered_days if day + 1 not in covered_days)
    gaps = [None, *(start - end - 1 for start, end in zip(starts[1:], ends))]
    expected = [
        (
            1,
            to_date(first),
            to_date(last),
            sum(first <= start <= end <= last for start, end in spans),
            gap,
        )
        for first, last, gap in zip(starts, ends, gaps)
    ]
    intervals_df = create_df(
        spark,
        "key long, s date, e date, one int",
        [(1, to_date(s), to_date(e), 1) for s, e in spans],
    )
    assert (
        collect_sorted_rows(merge_intervals(intervals_df, "key", "s", "e", ["one"]))
        == expected
    )


def test_runs_are_merged_across_block_boundaries(spark, draw):
    change_rates = {1: 0.02, 2: 0.6, 3: 0.0}
    events, states = [], {}
    for position in sorted(draw.sample(range(-(10**15), 10**15), 1500)):
        key = draw.choice([1, 1, 1, 2, 3])
        if draw.random() < change_rates[key]:
            states[key] = draw.choice([None, "", "a"])
        events.append((key, position, states.get(key), draw.randrange(5)))
    expected = []
    for key in change_rates:
        run_starts = [
            next(run)
            for _, run in groupby(
                (e for e in events if e[0] == key), key=lambda e: e[2]
            )
        ]
        for run_number, (run_start, next_start) in enumerate(
            pairwise([*run_starts, None]), start=1
        ):
            expected.append((*run_start, run_number, next_start and next_start[3]))
    events_df = create_df(spark, "key long, place long, state string, at int", events)
    assert (
        collect_sorted_rows(runs(events_df, "key", "place", ["state"], "at"))
        == expected
    )


def test_join_next_event_matches_strictly_later_event_and_breaks_ties_by_value(
    spark, draw
):
    events = [
        (n, draw.choice([1, 1, 2, 3]), timestamp_at_hour(draw.randrange(300)))
        for n in range(400)
    ]
    candidates = [
        (draw.choice([1] * 30 + [2]), timestamp_at_hour(draw.randrange(250)), n)
        for n in draw.sample(range(999), 300)
    ]
    expected = [
        (
            n,
            min(
                ((t, v) for k, t, v in candidates if k == key and t > event_ts),
                default=(None, None),
            )[1],
        )
        for n, key, event_ts in events
    ]
    joined_df = join_next_event(
        create_df(spark, "n int, key long, at timestamp", events),
        create_df(spark, "key long, at timestamp, value long", candidates),
        ["key"],
        "at",
        "value",
    )
    assert collect_sorted_rows(joined_df, "n", "next.value") == expected


def test_connected_components_on_chain_star_and_random_graphs(spark, draw):
    edges = [*pairwise(range(400)), *((1000, leaf) for leaf in range(1001, 1300))]
    edges += [tuple(draw.sample(range(2000, 2300), 2)) for _ in range(170)]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    edges_with_self_loop_df = create_df(spark, "a long, b long", [*edges, (5000, 5000)])
    labelled_nodes = collect_sorted_rows(
        connected_components(edges_with_self_loop_df), "component", "node"
    )
    actual = [
        frozenset(node for _, node in members)
        for _, members in groupby(labelled_nodes, key=lambda row: row[0])
    ]
    assert len(labelled_nodes) == len(component_by_node)
    assert set(actual) == set(component_by_node.values())


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    row[j] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (char_a != char_b),
                )
            )
    return row[-1]


def test_find_near_pairs_returns_all_matches_in_large_and_small_blocks(spark, draw):
    def add_typos(word: str) -> str:
        for _ in range(draw.randrange(3)):
            index = draw.randint(0, len(word))
            word = (
                word[:index]
                + draw.choice(["", "a", "é", "😀"])
                + word[index + draw.randrange(2) :]
            )
        return word

    words = [
        "".join(draw.choices("abcdeéж😀 ", k=length)) for length in (*range(15), 23, 40)
    ]

    def generate_records():
        large_block = {
            ("crowded", add_typos(word)) for word in words for _ in range(14)
        }
        return sorted(large_block | {("small", add_typos(words[8])) for _ in range(16)})

    left = generate_records()
    right = generate_records() + [("alone", "a")]
    expected = [
        (left_block, a, b, distance)
        for left_block, a in left
        for right_block, b in right
        if left_block == right_block
        and abs(len(a) - len(b)) <= 2
        and (distance := edit_distance(a, b)) <= 2
    ]
    tables = (
        create_df(spark, "block string, text string", rows) for rows in (left, right)
    )
    assert collect_sorted_rows(find_near_pairs(*tables, "block", "text")) == sorted(
        expected
    )


def test_candidate_pairs_stay_selective_with_long_common_prefix(spark, draw):
    def generate_records() -> list[tuple]:
        return sorted(
            {
                (
                    "000",
                    "UNKNOWN CUSTOMER " + "".join(draw.choices(ascii_uppercase, k=7)),
                )
                for _ in range(8000)
            }
        )

    tables = [
        create_df(spark, "block string, text string", generate_records())
        for _ in range(2)
    ]
    assert candidate_pairs(*tables, "block", "text").count() < 0.01 * 8000**2


def test_each_rule_passes_valid_rows_and_reports_violations(spark):
    schema = "id long, parent long, status string, amount int, valid_from_ts timestamp, valid_to_ts timestamp"
    clean = [
        (1, 1, "it's", 0, timestamp_at_hour(0), timestamp_at_hour(48)),
        (2, None, None, 5, timestamp_at_hour(1), None),
    ]
    dirty = [
        (1, 9, "Bad", -3, timestamp_at_hour(-9), timestamp_at_hour(0)),
        (1, 9, "Bad", 1, timestamp_at_hour(-5), None),
        (1, 1, "", 1, timestamp_at_hour(0), None),
    ]
    dirty += [(None, 1, "it's", 1, timestamp_at_hour(0), None)] * 2
    tables = {
        name: create_df(spark, schema, rows)
        for name, rows in {"clean": clean, "dirty": dirty, "empty": []}.items()
    }
    rules = {
        "not_null": (checks.not_null("id"), 2),
        "unique": (checks.unique("id"), 1),
        "unique_combination": (checks.unique_combination("id", "parent"), 2),
        "accepted_values": (checks.accepted_values("status", ["it's"]), 2),
        "listed_rows": (checks.listed_rows("status", ["it's"]), 3),
        "pattern": (checks.matches_pattern("status", r"\w+'s|Ba"), 3),
        "references": (checks.references("parent", "clean", "id"), 2),
        "no_overlap": (checks.no_overlap("id"), 1),
        "minimum": (checks.minimum("amount", 0), -3),
        "fresh": (
            checks.fresh("valid_from_ts", timestamp_at_hour(48), timedelta(days=2)),
            172_800,
        ),
    }
    all_checks = [
        checks.Check(table, name, "", rule)
        for table in tables
        for name, (rule, _) in rules.items()
    ]
    report = collect_sorted_rows(
        checks.run_checks(tables.get, all_checks),
        "table_name",
        "check_name",
        "observed",
        "passed",
    )
    expected_failures = [
        ("dirty", name, observed) for name, (_, observed) in rules.items()
    ]
    expected_failures += [("empty", "fresh", None), ("empty", "minimum", None)]
    assert len(report) == len(all_checks)
    assert [row[:3] for row in report if not row[3]] == sort_rows(expected_failures)


def test_require_passed_lists_failed_checks(spark):
    report_df = create_df(
        spark, "check string, passed boolean", [("fine", True), ("broken", False)]
    )
    checks.require_passed(report_df.where(col("passed")))
    with pytest.raises(checks.ChecksFailed, match="1 failed:\ncheck=broken"):
        checks.require_passed(report_df)

"""Small random tables dense in edge cases: duplicate keys, ties, boundary timestamps and invalid values.

All names, ids, phone numbers, addresses and malformed payloads here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.tables import utc

SNAPSHOT_TIMESTAMPS = [
    utc("2024-06-01"),
    utc("2025-01-31 23:59:59"),
    utc("2025-11-03 08:15:30.25"),
    utc("2026-03-01 23:59:59"),
    utc("2026-04-10 23:59:59"),
]
DAILY_LOAD_TIMESTAMPS = [
    utc(f"2026-{day} 23:59:59")
    for day in ("01-05", "02-09", "03-11", "03-31", "04-08", "04-10")
]
DAILY_LOAD_TIMESTAMPS.append(utc("2026-04-01"))

EDGE_CASE_DATES = [
    date.fromisoformat(text)
    for text in "1969-12-31 2023-02-28 2024-01-30 2024-01-31 2024-02-29 2024-06-01 2025-01-31 2025-02-01 2026-03-01"
    " 2026-03-31 2026-04-10 2026-04-11 2026-05-01 2028-06-18 2028-06-19 2099-12-31".split()
]
NATIONAL_IDS = [
    None,
    None,
    "",
    "000",
    " N1",
    "n1",
    *(f"N{number}" for number in range(1, 25)),
]
PHONES = [
    "",
    "n/a",
    "+1 555 0100",
    "15550100",
    *(f"55501{number:02}" for number in range(1, 8)),
]
NAMES = [
    "Ann Lee",
    " ann\t lee\r\n",
    "Anne Lea",
    "Ann Lee",
    "Zoë Åm",
    "ZOE\vAM",
    "Иван Ро",
    "иван  ро",
    "",
    "Bo 😀",
]
EMAILS = [
    None,
    None,
    "",
    "a@b.test",
    "A@B.test",
    "a@b",
    "a@b.test\n",
    "a@@b.test",
    "@b.test",
    "a@.test",
    "a|b@c.test",
]
AMOUNTS = [
    Decimal(text)
    for text in (
        "0",
        "-0.50",
        "0.01",
        "10",
        "10",
        "10",
        "99.99",
        "250",
        "999999999999.99",
    )
]


class _EdgeCaseGenerator(random.Random):
    def day(self) -> date:
        if self.random() < 0.4:
            return self.choice(EDGE_CASE_DATES)
        return date(2025, 10, 1) + timedelta(self.randrange(200))

    def instant(self) -> datetime:
        base = (
            self.choice(SNAPSHOT_TIMESTAMPS)
            if self.random() < 0.2
            else utc(self.day().isoformat())
        )
        return base + timedelta(microseconds=self.choice([0, 0, -1, 1, 43_200_000_000]))

    def reference(self, parent_count: int) -> int:
        """Return a skewed foreign key that is 1 at least a third of the time and occasionally has no parent row."""
        return 1 if self.random() < 1 / 3 else self.randint(1, parent_count + 2)

    def status(self, *statuses: str) -> str:
        return (
            self.choice(statuses)
            if self.random() < 0.85
            else self.choice(["", statuses[0].upper(), f"{statuses[0]} "])
        )

    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random() < null_rate else value

    def snapshots(
        self,
        id_column: str,
        count: int,
        value_pools: dict[str, list],
        load_times: list[datetime],
    ) -> list[dict]:
        rows = []
        for entity_id in range(1, count + 1):
            values = {column: self.choice(pool) for column, pool in value_pools.items()}
            for loaded_at in load_times:
                if self.random() < 0.3:
                    column = self.choice(list(value_pools))
                    values[column] = self.choice(value_pools[column])
                if self.random() < 0.85:
                    rows.append(
                        {id_column: entity_id, **values, "loaded_at": loaded_at}
                    )
        return rows

    def transactions(self, id_column: str, count: int, make_row) -> list[dict]:
        return [
            {
                id_column: n,
                **make_row(),
                "loaded_at": self.choice(DAILY_LOAD_TIMESTAMPS),
            }
            for n in range(1, count + 1)
        ]

    def feed(self, id_column: str, count: int, make_row) -> list[dict]:
        """Generate out-of-order feed rows, with 10% duplicated to simulate redelivery."""
        rows = [
            {id_column: offset, **make_row()}
            for offset in self.sample(range(10**12), count)
        ]
        rows += self.sample(rows, count // 10)
        self.shuffle(rows)
        return rows

    def export(self, landing_rows: list[dict]) -> list[dict]:
        """Simulate the next day's export: a few deletes, inserts and updates to copied, null or long values."""
        id_column, *columns, _ = landing_rows[0]
        rows = [dict(row) for row in landing_rows if self.random() < 0.95]
        rows += [{**self.choice(landing_rows), id_column: 1000 + i} for i in range(5)]
        for row in self.sample(rows, len(rows) // 4):
            for column in self.sample(columns, 2):
                edge_cases = {
                    "phone_number": [None, "é" * 32, "9" * 33],
                    "disbursement_date": [None],
                    "paid_at": [None],
                }
                row[column] = self.choice(
                    [self.choice(landing_rows)[column], *edge_cases.get(column, [])]
                )
        return rows

    def loan(self) -> dict:
        return {
            "application_id": self.maybe(self.reference(40)),
            "customer_id": self.reference(40),
            "branch_id": self.reference(3),
            "principal_amount": self.choice(AMOUNTS),
            "status": self.status("active", "closed", "defaulted"),
            "disbursement_date": self.day(),
            "created_at": self.instant(),
        }

    def application(self) -> dict:
        return {
            "customer_id": self.reference(40),
            "branch_id": self.reference(3),
            "amount_requested": self.choice(AMOUNTS),
            "status": self.status("pending", "approved", "rejected"),
            "applied_at": self.instant(),
        }

    def repayment(self) -> dict:
        return {
            "loan_id": self.reference(120),
            "amount": self.choice(AMOUNTS),
            "paid_at": self.instant(),
            "status": self.status("completed", "completed", "failed"),
        }

    def policy(self) -> dict:
        start = self.day()
        return {
            "policy_holder_id": self.reference(40),
            "policy_number": f"P{self.randrange(400)}",
            "product_type": self.choice(["home", "Home", "trip", "unknown", "é" * 65]),
            "premium_amount": self.choice(AMOUNTS[:-1]),
            "coverage_start_date": start,
            "coverage_end_date": self.choice(
                [self.day(), start + timedelta(self.choice([-1, 0, 1, 5, 30, 365]))]
            ),
            "status": self.status("active", "active", "active", "lapsed", "cancelled"),
        }

    def claim(self) -> dict:
        return {
            "policy_id": self.reference(120),
            "claim_amount": self.choice(AMOUNTS),
            "status": self.status("open", "approved", "denied", "closed"),
            "filed_at": self.instant(),
            "settled_at": self.maybe(self.instant(), 0.3),
        }

    def loan_change(self) -> dict:
        loaded_at = utc("2026-04-10 23:59:59") + timedelta(hours=self.randint(-2, 4))
        return {
            **{column: self.maybe(value) for column, value in self.loan().items()},
            "loan_id": self.choice([1, self.randint(115, 125)]),
            "is_deleted": self.random() < 0.2,
            "committed_at": loaded_at
            - timedelta(seconds=self.choice([-0.5, 0, 1.5, 900, 86_400])),
            "loaded_at": loaded_at,
        }

    def repayment_event(self) -> dict:
        paid_at = utc("2026-04-09") + timedelta(
            hours=12 * self.randrange(8), microseconds=self.choice([0, 0, 1, -1])
        )
        values = {
            "repayment_id": self.randint(480, 600),
            "loan_id": self.choice([1, 1, 2, 3, 4, 999]),
            "amount": self.choice(AMOUNTS[:5]),
            "paid_at": self.choice([paid_at, paid_at, paid_at, self.instant()]),
            "status": self.status("completed", "failed"),
        }
        published_at = paid_at + timedelta(minutes=self.choice([-5, 0, 59, 60, 50_000]))
        return {
            **{column: self.maybe(value, 0.04) for column, value in values.items()},
            "published_at": published_at,
        }

    def claim_message(self) -> dict:
        body = {
            "policy_id": self.choice([1, -7, 2**63 - 1]),
            "claim_amount": self.choice(["0.00", "012.50", "999999999999.99"]),
            "status": self.choice(["open", "closed"]),
            "filed_at": self.choice(
                ["2026-04-11T08:00:00Z", "2024-02-29T23:59:59-03:30"]
            ),
            **self.choice(
                [{}, {"settled_at": None}, {"settled_at": "2026-04-12T15:00:00+07:00"}]
            ),
            **self.choice([{}, {"review": {"status": "queued", "policy_id": "x"}}]),
        }
        invalid_fields = [
            *({"policy_id": value} for value in ("1", 1.5, 2**63, None, True)),
            *(
                {"claim_amount": value}
                for value in (12.55, "12.5", "-1.00", "1234567890123.00", "1.00\n")
            ),
            *(
                {"filed_at": value}
                for value in (
                    None,
                    "2026-02-30T08:00:00Z",
                    "2026-04-11T08:00:00",
                    "2026-04-11",
                )
            ),
            *(
                {"settled_at": value}
                for value in ("", 0, "2026-04-11T08:00:00.5Z", "2026-04-11T24:00:00Z")
            ),
            {"status": "Open"},
        ]
        valid_json = json.dumps(body, indent=self.choice([None, 1]))
        malformed = [
            None,
            "",
            "null",
            valid_json[:-1],
            f"[{valid_json}]",
            f"{valid_json} x",
            valid_json.replace('"', "'"),
        ]
        payload = self.choice(
            [
                valid_json,
                valid_json,
                json.dumps(body | self.choice(invalid_fields)),
                self.choice(malformed),
            ]
        )
        return {
            "claim_id": self.maybe(self.randint(60, 200)),
            "payload": payload,
            "published_at": self.instant(),
        }

    def extract_line(self, policy_row: dict) -> dict:
        edge_cases = {
            "policy_id": [None, " 007 ", "130", "+1", "1.0", "9" * 19, "１"],
            "policy_holder_id": ["", "9" * 18, "-1", "2\n"],
            "policy_number": ["  ", "é" * 64, "x" * 65, "\t"],
            "premium_amount": [
                "1.005",
                "1.00499",
                "0" * 45 + "1",
                "999999999999.995",
                ".5",
                "5.",
                "1e2",
                "NaN",
            ],
            "coverage_start_date": [
                "0001-01-01",
                "0000-01-01",
                "1582-10-10",
                "2025-02-29",
                "2025-2-3",
            ],
            "coverage_end_date": ["9999-12-31", "2025-01-01 00:00:00", "01/02/2025"],
            "status": [" lapsed ", "ACTIVE", None],
        }
        line = {column: str(value) for column, value in policy_row.items()}
        return line | {
            column: self.choice(edge_cases[column])
            for column in self.sample(list(edge_cases), self.randrange(3))
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = _EdgeCaseGenerator(seed)
    signup_times = [
        utc("2020-01-21 23:59:59"),
        utc("2022-12-31 23:59:59"),
        utc("2023-01-01"),
        utc("2023-03-22"),
    ]
    person_pools = {
        "national_id": NATIONAL_IDS,
        "phone_number": PHONES,
        "full_name": NAMES,
        "email": EMAILS,
    }
    person_pools["created_at"] = signup_times
    branch_pools = {
        "branch_name": ["A", "a", "A|B"],
        "city": ["C", "B|C", "unknown"],
        "opened_at": signup_times,
    }
    policies = gen.transactions("policy_id", 120, gen.policy)
    tables = {
        "lending_branches": gen.snapshots(
            "branch_id", 4, branch_pools, SNAPSHOT_TIMESTAMPS
        ),
        "lending_customers": gen.snapshots(
            "customer_id",
            40,
            person_pools | {"primary_branch_id": [1, 1, 2, 9]},
            SNAPSHOT_TIMESTAMPS,
        ),
        "insurance_policy_holders": gen.snapshots(
            "policy_holder_id",
            40,
            person_pools,
            [utc("2024-03-01"), *SNAPSHOT_TIMESTAMPS],
        ),
        "lending_loan_applications": gen.transactions(
            "application_id", 40, gen.application
        ),
        "lending_loans": gen.transactions("loan_id", 120, gen.loan),
        "lending_repayments": gen.transactions("repayment_id", 500, gen.repayment),
        "insurance_policies": policies,
        "insurance_claims": gen.transactions("claim_id", 100, gen.claim),
        "loan_changes": gen.feed("change_id", 120, gen.loan_change),
        "repayment_events": gen.feed("event_id", 250, gen.repayment_event),
        "claim_messages": gen.feed("message_id", 250, gen.claim_message),
        "policy_extract": [
            {"line_id": n, **gen.extract_line(gen.choice(policies))}
            for n in range(1, 250)
        ],
    }
    for name in ("lending_customers", "insurance_policy_holders"):
        tables[f"source_{name}"] = gen.export(
            [row for row in tables[name] if row["loaded_at"] == SNAPSHOT_TIMESTAMPS[-1]]
        )
    return tables | {
        f"source_{name}": gen.export(tables[name])
        for name in ("lending_loans", "lending_repayments")
    }

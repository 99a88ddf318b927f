"""Generate a small random export with frequent data quality issues of every kind. All data is synthetic.

Values are sampled from short lists, so ties, duplicate natural keys and boundary dates are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tallyhouse.model.crm import (
    CRM_BATCH_LINES,
    CUSTOMERS,
    PLANS,
    SUBSCRIPTIONS,
    TRANSACTIONS,
    Entity,
)
from tallyhouse.model.table import DATE, Table
from tallyhouse.model.tables import ETL_RUNS
from tallyhouse.quality.orders import ORDER_LINES, ORDERS

NAMES = ["Straße AG", "STRASSE AG", "Acme", "ACME", "Acme ", "Acne"]
NAMES += ["Écoles", "écoles", "Ecoles", "", "O'Neil \\ Co", "星😀", "x" * 101]
COUNTRIES = ["Velmarra", "Velmarra", "VELMARRA", "Velmarra ", "Côte", ""]
OUT_OF_RANGE_DATES = [
    date(1900, 1, 1),
    date(2019, 12, 31),
    date(2031, 1, 1),
    date(9999, 12, 31),
]
# Timestamps at and around the cutoff times of the built-in jobs.
BOUNDARY_TIMESTAMPS = [
    datetime(year, month, day) + timedelta(microseconds=offset)
    for year, month, day in [
        (2023, 1, 1),
        (2026, 1, 1),
        (2026, 4, 1),
        (2026, 5, 15),
        (2026, 7, 1),
        (2027, 1, 1),
    ]
    for offset in (-1, 0, 1)
]
LITERALS = [
    None,
    "",
    "7",
    "-7",
    "007",
    " 7",
    "7\n",
    "+7",
    "7.",
    ".5",
    "1e3",
    "٣",
    "2147483648",
    "9223372036854775808",
]
LITERALS += ["19.995", "-0.005", "99999999.994", "99999999.995", "9999999999.995"]
LITERALS += [
    "2024-02-29",
    "2025-02-29",
    "2024-2-9",
    "0000-01-01",
    "0001-01-01",
    "2024-01-01 ",
]
LITERALS += ["😀" * 50, "😀" * 51, "x" * 100, "x" * 101]

# The hot-key parent records are valid, so that their many child records reach the clean layer.
HOT_KEY_VALUES = {
    CUSTOMERS: ["Reseller", "Velmarra", "Retail", date(2020, 1, 1)],
    PLANS: ["Standard", "Monthly", 1, "Starter", 10],
    SUBSCRIPTIONS: [0, 0, date(2024, 1, 31), None, 10],
}
# Edge cases that random generation rarely produces. Customer 9001's signup date is backdated, so a
# subscription passes validation even though no SCD2 version of the customer covers it.
EARLY = datetime(2022, 1, 1)
LATE = datetime(2026, 2, 1)
SEEDED_ROWS = {
    CUSTOMERS.export: [[9001, "Planted", "Côte", "Legal", "2021-06-01", EARLY, EARLY]],
    CUSTOMERS.changes: [
        [9001, 9001, "Planted", "Côte", "Legal", "2021-01-01", LATE, LATE]
    ],
    SUBSCRIPTIONS.export: [[9001, 9001, 0, "2021-02-01", None, 10, LATE, LATE]],
    TRANSACTIONS.export: [[9001, 9001, "2021-02-01", "Success", 10, LATE]],
}
RENAMED_ON_SIGNUP_DAY = [
    9002,
    9001,
    "Replanted",
    "Côte",
    "Legal",
    "2021-01-01",
    "2021-06-01",
    datetime(2026, 6, 1),
]


class MessyExport:
    """Random export generator. With `back_dating`, customer changes may take effect out of order, which blocks publishing."""

    def __init__(self, seed: int, back_dating: bool = False) -> None:
        self.random = random.Random(seed)
        self.back_dating = back_dating
        self.customer_ids = self._ids(70)
        self.plan_ids = self._ids(16)
        self.sub_ids = self._ids(420)
        self.starts = {0: HOT_KEY_VALUES[SUBSCRIPTIONS][2]}

    def tables(self) -> dict[Table, list]:
        tables = {
            **self._entity(CUSTOMERS, self.customer_ids, self._customer, edits=90),
            **self._entity(PLANS, self.plan_ids, self._plan, edits=12),
            **self._entity(SUBSCRIPTIONS, self.sub_ids, self._subscription, edits=160),
            **self._entity(TRANSACTIONS, self._ids(2500), self._payment, edits=400),
            CRM_BATCH_LINES: [
                self._line(line_id)
                for line_id in self.random.sample(range(-50, 5000), 400)
            ],
            ETL_RUNS: [
                self._run(run_id) for run_id in self.random.sample(range(1, 200), 60)
            ],
            ORDERS: [(key, self._odd(datetime(2000, 1, 2, 12))) for key in range(8)],
            ORDER_LINES: [self._order_line() for _ in range(60)],
        }
        if self.back_dating:
            tables[CUSTOMERS.changes].append(RENAMED_ON_SIGNUP_DAY)
        return {
            table: rows + SEEDED_ROWS.get(table, []) for table, rows in tables.items()
        }

    def _ids(self, count: int) -> list[int]:
        """Return unique ids spread over several storage partitions. The first, 0, is the hot key."""
        return [
            0,
            *(
                number + self.random.choice([0, 0, 1, 2, 3, 4, 5, -1]) * 2**28
                for number in range(1, count)
            ),
        ]

    def _odd(self, default, *edge_cases, share: float = 0.03):
        return (
            self.random.choice([None, *edge_cases])
            if self.random.random() < share
            else default
        )

    def _instant(self) -> datetime:
        if self.random.random() < 0.15:
            return self.random.choice(BOUNDARY_TIMESTAMPS)
        days = self.random.randrange(0, 1700, 7)
        seconds = self.random.choice([0, 0, 0.5, 3600])
        return datetime(2022, 6, 1) + timedelta(days, seconds)

    def _reference(self, ids: list[int]) -> int | None:
        """Return a random foreign key, skewed so that about a third reference the hot key."""
        return self._odd(
            ids[0] if self.random.random() < 1 / 3 else self.random.choice(ids),
            987654321,
        )

    def _entity(
        self, entity: Entity, ids: list[int], generate_values, edits: int
    ) -> dict[Table, list]:
        def build_row(
            record_id: int, business_values: list, ingested_at: datetime
        ) -> list:
            days_back = (
                self.random.choice([0, 400, 2000, 2600]) if self.back_dating else 0
            )
            effective_at = ingested_at - timedelta(days_back)
            return [
                record_id,
                *business_values,
                *[effective_at, ingested_at][-len(entity.timestamps) :],
            ]

        initial_values = {record_id: generate_values(record_id) for record_id in ids}
        ingestion_times = {record_id: self._instant() for record_id in ids}
        if entity in HOT_KEY_VALUES:
            initial_values[0], ingestion_times[0] = HOT_KEY_VALUES[entity], EARLY
        if entity in (CUSTOMERS, PLANS):
            ingestion_times |= {
                record_id: EARLY for record_id in ids[: len(ids) * 2 // 3]
            }
        changes = []
        for change_id in self.random.sample(range(edits * 3), edits):
            record_id = self.random.choice(
                ids[:8] if self.random.random() < 0.2 else ids
            )
            value_pairs = zip(initial_values[record_id], generate_values(record_id))
            updated_values = [
                new if self.random.random() < 0.3 else old for old, new in value_pairs
            ]
            if entity is CUSTOMERS and not self.back_dating:
                # A version must not end before it begins, so no change takes effect on a day with a run cutoff.
                changed_at = self._instant().replace(day=20)
            else:
                changed_at = (
                    ingestion_times[record_id]
                    if self.random.random() < 0.1
                    else self._instant()
                )
            changes += [
                [change_id, *build_row(record_id, updated_values, changed_at)]
            ] * self.random.choice([1, 1, 1, 2])
        # The last three ids can only appear in the change log.
        return {
            entity.export: [
                build_row(i, initial_values[i], ingestion_times[i]) for i in ids[:-3]
            ],
            entity.changes: changes,
        }

    def _customer(self, customer_id: int) -> list:
        name = (
            self.random.choice(NAMES)
            if self.random.random() < 0.6
            else f"Firm {customer_id}"
        )
        signup = self.random.choice(
            [date(2020, 1, 1), date(2020, 1, 1), date(2021, 11, 30)]
        )
        industry = self.random.choice(["Legal", "legal", "Mining"])
        return [
            self._odd(name),
            self._odd(self.random.choice(COUNTRIES)),
            self._odd(industry),
            self._odd(signup, *OUT_OF_RANGE_DATES),
        ]

    def _plan(self, plan_id: int) -> list:
        return [
            self._odd(f"Plan {plan_id}", "Solo", "SOLO", "Solo", share=0.3),
            self._odd(self.random.choice(["Monthly", "Annual"]), "monthly"),
            self._odd(self.random.choice([1, 1, 3, 12, 2**31 - 1]), 0, -1),
            self._odd(
                self.random.choice(["Starter", "Professional", "Enterprise"]), "Gold"
            ),
            self._odd(self.random.choice([10, 25.5]), 0, 0, -3, share=0.12),
        ]

    def _subscription(self, sub_id: int) -> list:
        month = date(self.random.randint(2021, 2026), self.random.randint(1, 12), 1)
        start = month - timedelta(self.random.choice([0, 1, 2]))
        self.starts.setdefault(sub_id, start)
        end = self.random.choice(
            [None, *(start + timedelta(days) for days in (0, 27, 29, 30, 59, 90, 364))]
        )
        return [
            self._reference(self.customer_ids),
            self._reference(self.plan_ids),
            self._odd(start, *OUT_OF_RANGE_DATES),
            self._odd(end, start - timedelta(1), *OUT_OF_RANGE_DATES),
            self._odd(self.random.choice([0.01, 10, 10, 10.01, 25.5, 2500]), 0, -1),
        ]

    def _payment(self, tx_id: int) -> list:
        sub_id = self._reference(self.sub_ids)
        start = self.starts.get(sub_id, date(2024, 1, 1))
        payment_date = start + timedelta(
            self.random.choice([-1, 0, 0, 1, 2, 3, 27, 30, 31, 33, 90])
        )
        if sub_id == 0 and self.random.random() < 0.5:
            payment_date += timedelta(self.random.randrange(800))
        status = self.random.choice(
            ["Success", "Success", "Failed", "Failed", "Refunded"]
        )
        amount = self.random.choice([0, 10, 10, 12.34, 999.99])
        return [
            sub_id,
            self._odd(payment_date, date(2030, 12, 31), *OUT_OF_RANGE_DATES),
            self._odd(status, "success", ""),
            self._odd(amount, -5),
        ]

    def _line(self, line_id: int) -> list:
        entity = self.random.choice([CUSTOMERS, PLANS, SUBSCRIPTIONS, TRANSACTIONS])
        valid_literals = [
            "2026-06-01" if field.type == DATE else "12" for field in entity.values
        ]
        literals = [self._odd(text, *LITERALS, share=0.35) for text in valid_literals]
        target_table = self._odd(entity.export.name, "RAW_PLANS", "raw_invoices")
        raw_values = self._odd(literals, [], literals[1:], [*literals, "x"], share=0.1)
        return [line_id, target_table, raw_values, datetime(2026, 6, 24)]

    def _run(self, run_id: int) -> list:
        lower, upper = sorted(
            [self._instant(), self._instant()], reverse=self.random.random() < 0.15
        )
        status = self.random.choice(
            ["COMPLETED", "COMPLETED", "RUNNING", "FAILED", "completed"]
        )
        bounds = [self._odd(lower, upper, share=0.1), self._odd(upper, share=0.1)]
        return [run_id, upper, None, status, upper.date(), *bounds]

    def _order_line(self) -> list:
        shipped_at = self.random.choice(
            ["2000-01-01 23:00", "2000-01-02", "2005-12-31 23:00", "2006-01-01"]
        )
        return [
            self.random.randrange(10),
            self._odd(self.random.randrange(5), share=0.1),
            self._odd(1.5, -0.5, 0.0, share=0.2),
            self._odd("A", "a", share=0.1),
            self._odd(shipped_at, share=0.1),
        ]

"""Small test tables covering edge cases that are rare in typical data. All rows are synthetic."""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daymark.sources.tables import SCHEMAS

INT_MAX = 2**31 - 1
EDGE_DAYS = [
    dt.date.fromisoformat(day)
    for day in """1900-01-01 1982-01-18 1999-12-31 2000-01-01 2000-01-02 2000-01-03 2000-02-29 2000-12-31 2001-01-01
    2020-12-25 2021-12-31 2022-01-01 2024-02-29 2024-03-10 2024-09-15 2025-07-04 2025-09-12 2025-09-15 2025-12-31
    2026-01-01 2100-02-28 2100-12-30 2100-12-31 2101-01-01""".split()
]
EDGE_TIMES = [
    dt.time(),
    dt.time(2, 30),
    dt.time(8, 59, 59, 999999),
    dt.time(9),
    dt.time(17),
    dt.time.max,
]
EDGE_AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.01", "-0.01", "0.05", "999999999999.99", "-999999999999.99")
]

ALWAYS_CLOSED = 1
CLOSED_IN_EVEN_YEARS = 2
MONDAYS_ONLY = 3
CALENDAR_IDS = [*range(1, 15), 99]

# Synthetic lines that are invalid JSON on their own but would parse if embedded in an enclosing array.
_VALID_JSON_ENTRY = '{"entry_ref": "a", "day": "2024-04-01", "amount": "9"}'
JSON_INJECTION_LINES = [
    f'{_VALID_JSON_ENTRY}], "x": [1',
    f'{_VALID_JSON_ENTRY}], "complete": true}} junk',
    f'], "entries": [{_VALID_JSON_ENTRY}',
    f'{_VALID_JSON_ENTRY}], "entries": [{{}}, {_VALID_JSON_ENTRY}',
    f"{_VALID_JSON_ENTRY}, {{}}]}}",
    f'{_VALID_JSON_ENTRY[:-1]}, "x": [1',
]

# Deliberately malformed entry lines, mixed with unusual but valid ones.
FEED_LINES = {
    "csv": [
        None,
        "",
        "entry_ref,day,amount",
        "entry_ref,day,amount ",
        "a,2024-01-31,1",
        " a , 20240201 , -0.5 ",
        "A,45292,999999999999.99",
        "b,2024-01-31,1\n",
        "b,2024-01-31\n,1",
        "b,\t2024-01-31,1",
        '"c",2024-01-31,1.00',
        '"c,d",2024-01-31,1.00',
        "d,2024-02-30,1",
        "d,2024-2-3,1",
        "d,00000101,1",
        "d,00000,1",
        "d,99999,1",
        "d,٢٠٢٤٠١٠١,1",
        "d,1999-12-31,x",
        "d,2100-12-31,1.",
        "d,2100-12-31,+1",
        "d,2100-12-31,1.234",
        "d,2100-12-31,1234567890123",
        "d,2100-12-31,-0",
        "d,2100-12-31,1,",
        "   ,2100-12-31,1",
        ",,",
        "e" * 9000 + ",2000-01-01,7",
    ],
    "json": [
        None,
        "",
        "null",
        "[]",
        "{}",
        "17",
        '"text"',
        "entry_ref,day,amount",
        '{"entry_ref": "a", "day": "2024-03-01", "amount": "2", "more": {"nested": [1]}}',
        ' {"amount": "3", "day": "36526", "entry_ref": "\\u00e9"} ',
        '[{"entry_ref": "f", "day": "2024-03-01", "amount": "2"}]',
        '{"entry_ref": "f", "day": "2024-03-01", "amount": "2"} and more',
        '{"entry_ref": "f", "day": "2024-03-01", "amount": "2"},{}',
        '{"entry_ref": "f", "day": "2024-03-01", "amount": "2"',
        '{"entry_ref": "f", "day": "2024-03-01", "amount": "2", "cut": "of',
        '{"entry_ref": "f", "day": "2024-03-01", "amount": "2\n}',
        '{"entry_ref": "f", "day": "2024-03-01\\u00", "amount": "2"}',
        "{'entry_ref': 'f', 'day': '2024-03-01', 'amount': '2'}",
        '{"entry_ref": "f", "day": 20240301, "amount": "2"}',
        '{"entry_ref": "f", "day": "20240301", "amount": 2.5}',
        '{"entry_ref": ["f"], "day": "20240301", "amount": "2"}',
        '{"entry_ref": "f", "day": null, "amount": "2"}',
        '{"entry_ref": "f", "day": "20240301"}',
        '{"ENTRY_REF": "f", "day": "20240301", "amount": "2"}',
        *JSON_INJECTION_LINES,
    ],
    "xml": ["g,2024-01-31,1"],
}


def write_table(
    data_dir: Path, table_name: str, rows: list[tuple], part: str | None = None
) -> None:
    """Write rows to Parquet using the table's declared schema, as a single file or as the given ``part`` file.

    Missing trailing columns are filled with nulls.
    """
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path = data_dir / f"{table_name}.parquet"
    if part:
        path.mkdir(parents=True, exist_ok=True)
        path /= f"{part}.parquet"
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


class EdgeCaseTables:
    """Generates edge-case rows, with one method per table."""

    def __init__(self, seed: int = 0) -> None:
        self.random = random.Random(seed)

    def write_all(self, data_dir: Path) -> None:
        for table_name in SCHEMAS:
            write_table(data_dir, table_name, getattr(self, table_name)())

    def pick(self, *values):
        """Return a random choice from ``values``, or occasionally ``None``."""
        return None if self.random.random() < 0.04 else self.random.choice(values)

    def day(self) -> dt.date:
        if self.random.random() < 0.2:
            return self.random.choice(EDGE_DAYS)
        return dt.date(self.random.randint(2020, 2024), 11, 1) + dt.timedelta(
            self.random.randrange(130)
        )

    def moment(self, day: dt.date | None = None) -> dt.datetime:
        random_time = dt.time(
            *(self.random.randrange(limit) for limit in (24, 60, 60, 10**6))
        )
        return dt.datetime.combine(
            day or self.day(), self.random.choice([*EDGE_TIMES, *[random_time] * 6])
        )

    def later(self, day: dt.date) -> dt.date:
        return day + dt.timedelta(
            self.random.choice([-40, -1, 0, 0, 1, 1, 2, 3, 5, 9, 31, 45, 400])
        )

    def amount(self) -> Decimal | None:
        return self.pick(
            *EDGE_AMOUNTS[:4],
            *(Decimal(self.random.randint(-5000, 20000)) / 100 for _ in range(12)),
        )

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 2)
        )

    def calendars(self) -> list[tuple]:
        date_ranges = """2020-01-01/2023-12-31 2019-06-01/2025-03-01 2020-12-25/2024-01-02 2024-02-29/2024-02-29
        2022-01-01/2022-01-02 1982-01-01/1983-12-31 2099-11-26/2102-01-01 2024-06-01/2025-01-31 2025-01-01/2025-12-31
        2021-01-01/2021-11-24 2020-01-01/2025-12-31 2024-12-31/2024-01-01 /2024-01-01 2024-01-01/""".split()
        zones = [
            "America/Chicago",
            "Pacific/Kiritimati",
            "Asia/Kolkata",
            "UTC",
            "utc",
            "+02:00",
            "",
            "Nowhere/Land",
        ]
        bounds = (
            [dt.date.fromisoformat(day) if day else None for day in text.split("/")]
            for text in date_ranges
        )
        return [
            (
                row_id,
                "unit",
                zones[(row_id - 1) % len(zones)],
                start,
                end,
                self.pick(self.moment(start), self.moment()),
            )
            for row_id, (start, end) in enumerate(bounds, 1)
        ]

    def holiday_rules(self) -> list[tuple]:
        def make_shutdown_rules(
            calendar_id: int, weekdays: range, year_step: int | None
        ) -> list[tuple]:
            return [
                (
                    calendar_id,
                    1,
                    "Shutdown",
                    "weekday_in_range",
                    month,
                    1,
                    31,
                    weekday,
                    None,
                    year_step,
                    True,
                    False,
                )
                for month in range(1, 13)
                for weekday in weekdays
            ]

        def make_random_rule() -> tuple:
            return (
                self.random.choice(CALENDAR_IDS),
                self.pick(-INT_MAX, 1, 1, 2),
                self.pick("", "Eve", "Fair", "Feast", "Rest", "🗓" * 50, "x" * 51),
                self.pick(
                    *[
                        "fixed",
                        "observed",
                        "observed",
                        "weekday_in_range",
                        "last_weekday",
                    ]
                    * 4,
                    "Fixed",
                ),
                self.pick(1, 1, 2, 2, 3, 11, 12, 12, 12, 13),
                self.pick(0, 1, 1, 2, 3, 23, 24, 26, 27, 28, 29, 30, 31, 31, INT_MAX),
                self.pick(0, 29, 31, 31, 31, 31, INT_MAX),
                self.pick(*range(9)),
                self.pick(None, None, None, None, 2022, INT_MAX),
                self.pick(None, None, None, None, None, 0, 1, 2, 3),
                self.pick(True, True, True, False),
                self.pick(True, False),
            )

        rules = make_shutdown_rules(
            ALWAYS_CLOSED, range(2, 7), None
        ) + make_shutdown_rules(CLOSED_IN_EVEN_YEARS, range(2, 7), 2)
        rules += make_shutdown_rules(MONDAYS_ONLY, range(3, 7), None) + [
            make_random_rule() for _ in range(260)
        ]
        return [(row_id, *rule) for row_id, rule in enumerate(rules)]

    def calendar_edits(self) -> list[tuple]:
        flag_cols = ["is_business_day"] * 6 + ["is_holiday", "is_org_holiday"]
        other_cols = [
            "holiday_name",
            "holiday_season_name",
            "date_key",
            "day_abbr",
            "calendar_date",
            "year_end",
            "Nope",
        ]
        values = [
            "true",
            "",
            "Day off",
            "🗓" * 50,
            "x" * 51,
            "45292",
            "045292",
            "45292\n",
            "1234567890",
            None,
        ]

        def make_edit(row_id: int) -> tuple:
            if self.random.random() < 0.6:
                change = self.pick(*flag_cols), self.pick(
                    "true", "false", "false", "TRUE"
                )
            else:
                change = self.pick(*other_cols), self.pick(*values)
            edited_at = dt.datetime(2025, 1, self.random.randint(1, 2))
            return (
                row_id,
                self.pick(*CALENDAR_IDS),
                self.pick(self.day()),
                *change,
                edited_at,
                None,
            )

        return self.with_repeats([make_edit(row_id) for row_id in range(3000)])

    def postings(self) -> list[tuple]:
        def make_posting(row_id: int) -> tuple:
            day = self.day()
            return (
                row_id * self.random.choice([1, 1, 1, -1, 10**9]),
                self.pick(1, 1, 1, 2, 3, 4),
                self.pick(*CALENDAR_IDS),
                self.pick(*CALENDAR_IDS, *[None] * 10),
                self.pick("fees", "fees", "Fees", "fees ", ""),
                self.pick(self.moment(day)),
                self.moment(self.later(day)),
                self.pick(
                    self.amount(), self.amount(), self.random.choice(EDGE_AMOUNTS)
                ),
                self.pick(0, 1, -1, 2, -10, 250, -251, 300, INT_MAX, -INT_MAX - 1),
                None,
            )

        return self.with_repeats([make_posting(row_id) for row_id in range(1, 1500)])

    def posting_batches(self) -> list[tuple]:
        counts = [None, -3, 0, 1, INT_MAX]
        return [
            (row_id, row_id % 3 or None, day, counts[row_id % 5])
            for row_id, day in enumerate(EDGE_DAYS)
        ] * 2

    def feed_lines(self) -> list[tuple]:
        lines = [
            (line_format, line)
            for line_format, lines in FEED_LINES.items()
            for line in lines
        ]
        return [(row_id, "entries", *line) for row_id, line in enumerate(lines)]

    def tickets(self) -> list[tuple]:
        def make_ticket(row_id: int) -> tuple:
            day = self.day()
            times = self.pick(self.moment(day)), self.pick(self.moment(self.later(day)))
            sla_limit = self.pick(-1, 0, 1, 1, 2, 5, 30, 700, 5000, INT_MAX)
            return (
                row_id,
                1,
                self.pick(*CALENDAR_IDS),
                self.pick("a", "A"),
                self.pick(1, 2),
                *times,
                sla_limit,
                None,
            )

        return [make_ticket(row_id) for row_id in range(700)]

    def agreements(self) -> list[tuple]:
        def make_agreement(row_id: int) -> tuple:
            start = self.day()
            end = self.random.choice(
                [self.later(start)] * 40 + [None, dt.date.max, dt.date(2100, 12, 31)]
            )
            roll_convention = self.pick(
                "following", "modified_following", "preceding", "none", "Following"
            )
            amount = self.pick(self.amount(), *EDGE_AMOUNTS)
            interval = self.pick(0, 1, 1, 3, 12, INT_MAX)
            return (
                row_id,
                self.pick(*range(20)),
                self.pick(start),
                end,
                amount,
                interval,
                roll_convention,
            )

        return [make_agreement(row_id) for row_id in range(400)]

    def daily_balances(self) -> list[tuple]:
        report_times = [dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)]
        account_ids = [1] * 40 + [2] * 10 + [3, 4, 5, 6]
        return [
            (
                row_id,
                self.pick(*account_ids),
                self.pick(self.day()),
                balance,
                self.random.choice(report_times),
            )
            for row_id in range(500)
            for balance in [self.pick(self.amount(), self.random.choice(EDGE_AMOUNTS))]
        ]

    def budgets(self) -> list[tuple]:
        period_labels = """Jan-2024|dec-2021| FEB-2024 |Nov-2022|2024 Q1|2021 q4|FY 2024|cy 2023|CY 2000|Dec-2100|FY 1999
        |2101 Q1|2024 Q5|FY  2024|ſep-2024|Jan-2024\n|\tJan-2024|Jan-02024||soon""".split(
            "|"
        )
        return [
            (
                row_id,
                self.pick(1, 2, 3, 9),
                self.pick(*CALENDAR_IDS),
                self.pick(*period_labels),
                amount,
            )
            for row_id in range(300)
            for amount in [self.pick(self.amount(), self.random.choice(EDGE_AMOUNTS))]
        ]

    def plan_tasks(self) -> list[tuple]:
        return [
            (row_id, row_id % 7, self.day(), self.pick(-1, 0, 1, 2, 5, 300), None)
            for row_id in range(150)
        ]

    def task_links(self) -> list[tuple]:
        acyclic_links = [
            (task, task - self.random.randint(1, 12))
            for task in self.random.choices(range(155), k=190)
        ]
        return self.with_repeats(
            [*acyclic_links, (120, 120), (130, 131), (131, 132), (132, 130)]
        )

    def orders(self) -> list[tuple]:
        prices = [1.005, 2.675, -0.125, 10.0, 1e-9, float("nan"), float("inf")]
        return [
            (row_id, self.pick(*prices), self.order_moment(), self.pick("HIGH", "high"))
            for row_id in range(200)
        ]

    def lineitem(self) -> list[tuple]:
        return self.with_repeats(
            [(self.random.randrange(210), self.order_moment()) for _ in range(500)]
        )

    def order_moment(self) -> dt.datetime | None:
        return self.pick(
            self.moment(
                dt.date(1994, 10, 1) + dt.timedelta(self.random.randrange(3100))
            )
        )

    def events(self) -> list[tuple]:
        return self.with_repeats(
            [
                (row_id // 2, self.pick(self.moment()), 1, "view")
                for row_id in range(200)
            ]
        )

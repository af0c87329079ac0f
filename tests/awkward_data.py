"""Small raw tables with many duplicates, conflicting records, hot keys and malformed values.

All names, SSNs and corrupted files here are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from loanmart.schemas import EXTRACTS, FINANCIAL_NUMERIC_COLUMNS

EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "-inf",
        "5d",
        "2f",
        "0x1p3",
        "1,250.00",
        "12..5",
    ),
    *(
        "１２",
        "7\u00a0",
        "\x017",
        "7\u2028",
        "1 2",
        "e5",
        ".",
        "+",
        "_",
        "5_",
        "__90.5__",
        "-2_",
    ),
    *(
        "7.0",
        "3.7",
        "-3.7",
        "+4",
        "5.",
        ".5",
        "35000E-2",
        "1e1",
        " 12 ",
        "\t6\x0b",
        "-0",
        "-0.5",
    ),
    *("-1", "0", "0.1", "0.3", "1e-3", "1e-60", "3e9"),
    *("2147483647.5", "-2147483648", "1e39", "1e999"),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "pending",
        "01/03/2024",
        "2023-02-30",
        "2024-3-1",
        "2024-03",
        "20240301",
    ),
    *(
        "2024-03-01 00:00:00",
        "2024-03-01T",
        "+2024-03-01",
        "0000-01-01",
        "2024-03-01\u2028",
    ),
    *(
        " 2024-03-01\t",
        "2024-03-15",
        "2024-02-29",
        "2034-01-01",
        "0001-01-01",
        "9999-12-31",
    ),
]
EDGE_CASE_IDS = [
    None,
    "",
    " C1",
    "c1",
    "C1 ",
    "é",
    "Ａ",
    "\U0001f600",
    'a,"b"',
    "#1",
    "\\",
]
EDGE_CASE_NAMES = [
    "Ann Lee",
    " padded ",
    'p "q", r',
    '"',
    '""',
    "a\\",
    'a\\"b',
    "#x",
    "Żółć",
    "",
    None,
]
LOAN_LISTS = [
    *(
        None,
        "",
        ",",
        " ",
        "and ",
        "Car Loan",
        "CAR LOAN,",
        "Car Loan, Car Loan, and Boat Loan",
    ),
    *(
        " and  and Boat Loan",
        "École Loan, éCOLE loan",
        "Land Loan,\tTab Loan",
        "AND Home Loan",
    ),
]
CREDIT_HISTORIES = [
    *(
        None,
        "",
        "12 Years and 3 Months",
        "7 Years and 11 Months",
        "5 Years",
        "8 Months",
    ),
    *("1 Year and 2 Months", "2.5 Years and 0 Months"),
    *("3 Months 4 Years 9 Years", "٣ Years 1 Months"),
    *(
        "99999999999 Years and 1 Months",
        "200000000 Years and 1 Months",
        "007 Years and 01 Months",
    ),
]
CREDIT_MIXES = ["Bad", "Standard", "Good", "good", " Bad", "Bad,Standard", None]
PAYMENT_BEHAVIOURS = [
    *(
        None,
        "???",
        "Low_spent_Small_value_payments",
        "High_spent_Medium_value_payments",
    ),
    *("low_spent_Large_value_payments", "High_spent", "was High_spent, now Low_spent"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    ledger = generator.ledger()
    keys = [
        (
            generator.customer(),
            generator.cell(
                _month_start(generator.pick(range(-3, 34))), EDGE_CASE_DATES
            ),
        )
        for _ in range(260)
    ]
    attributes = [generator.attribute(*generator.pick(keys)) for _ in range(350)]
    financials = [generator.financial(*generator.pick(keys)) for _ in range(380)]
    restated_months = {_month_start(2), _month_start(14), _month_start(35)}
    restated = [
        generator.corrected(row)
        for row in ledger
        if row["snapshot_date"] in restated_months
    ]
    # Add a month whose only restated row has no ID and is not at the month on book used for labels.
    restated.append({"snapshot_date": _month_start(9), "installment_num": "1"})
    ledger_updates = [
        generator.corrected(generator.pick(ledger[:400])) for _ in range(500)
    ]
    financial_updates = [
        generator.financial(*generator.pick(keys[:60])) for _ in range(90)
    ]
    sources = dict(zip(EXTRACTS, (ledger, attributes, financials), strict=True))
    return sources | {
        "ledger_restated": restated[3:],
        "ledger_feed": generator.feed(ledger_updates),
        "financials_feed": generator.feed(financial_updates),
        "csv_uploads": generator.uploads(sources),
        "extract_files": [
            upload
            | {"uploaded_at": upload["uploaded_at"].replace(year=2024 + index % 2)}
            for index, upload in enumerate(generator.uploads(sources))
        ],
    }


def _month_start(index: int) -> str:
    return f"{2023 + index // 12}-{index % 12 + 1:02d}-01"


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def cell(self, default: object, edge_cases: list, rate: float = 0.04) -> str | None:
        return self.pick(edge_cases) if self.chance(rate) else str(default)

    def customer(self) -> str | None:
        return self.cell(
            "C1" if self.chance(0.3) else f"C{self.pick(range(50))}", EDGE_CASE_IDS, 0.1
        )

    def ledger(self) -> list[dict]:
        rows = []
        for loan_index in range(150):
            start = self.pick(range(-5, 31))
            tenure = self.pick([6, 10, 10, 14])
            customer_id = self.customer()
            risk = self.pick([0.05, 0.3, 0.8])
            overdue = 0
            for mob in range(tenure + 1):
                due = 100 if mob else 0
                payments = (
                    [0, 0, 50] if self.chance(risk) else [due, due + overdue, due + 100]
                )
                paid = self.pick(payments)
                overdue += due - paid
                amounts = {
                    "tenure": tenure,
                    "installment_num": mob,
                    "loan_amt": 100 * tenure,
                    "due_amt": due,
                    "paid_amt": paid,
                    "overdue_amt": overdue,
                    "balance": 100 * (tenure - mob) + overdue,
                }
                for _ in range(self.pick([0, 1, 1, 1, 1, 1, 1, 2, 3])):
                    row = {
                        name: self.cell(value, EDGE_CASE_NUMBERS)
                        for name, value in amounts.items()
                    }
                    row["loan_id"] = self.cell(f"L{loan_index % 140}", EDGE_CASE_IDS)
                    row["customer_id"] = (
                        self.customer() if self.chance(0.05) else customer_id
                    )
                    row["loan_start_date"] = self.cell(
                        _month_start(start), EDGE_CASE_DATES
                    )
                    row["snapshot_date"] = self.cell(
                        _month_start(start + mob), EDGE_CASE_DATES
                    )
                    rows.append(row)
        self.random.shuffle(rows)
        return rows

    def corrected(self, row: dict) -> dict:
        changes = {
            "overdue_amt": self.pick(["0", "100", "250"]),
            "installment_num": self.pick(["5", "6", "6"]),
            "loan_id": f"L{self.pick(range(135, 150))}",
        }
        return row | {
            name: value for name, value in changes.items() if self.chance(0.3)
        }

    def attribute(self, customer_id: str | None, snapshot_date: str | None) -> dict:
        ssn = f"000-00-{self.pick(range(1200)):06d}"
        return {
            "customer_id": customer_id,
            "name": self.pick(EDGE_CASE_NAMES),
            "age": self.cell(
                self.pick(range(16, 103)), [*EDGE_CASE_NUMBERS, "30-35", "-500"], 0.2
            ),
            "ssn": self.cell(
                ssn, [None, "withheld", " 000-00-000001", "000-00-00000１"], 0.2
            ),
            "occupation": self.pick(["Cook", "__", " COOK ", None]),
            "snapshot_date": snapshot_date,
        }

    def financial(self, customer_id: str | None, snapshot_date: str | None) -> dict:
        numbers = {
            name: (
                self.pick(range(6))
                if dtype == "int"
                else self.pick(range(90_000)) / 100
            )
            for name, dtype in FINANCIAL_NUMERIC_COLUMNS.items()
        }
        return {
            name: self.cell(value, EDGE_CASE_NUMBERS, 0.2)
            for name, value in numbers.items()
        } | {
            "customer_id": customer_id,
            "snapshot_date": snapshot_date,
            "credit_utilization_ratio": "0.1",
            "type_of_loan": self.pick(LOAN_LISTS),
            "credit_mix": self.pick(CREDIT_MIXES),
            "credit_history_age": self.pick(CREDIT_HISTORIES),
            "payment_of_min_amount": self.pick(["Yes", "No", "Yes ", "NO", "", None]),
            "payment_behaviour": self.pick(PAYMENT_BEHAVIOURS),
        }

    def feed(self, rows: list[dict]) -> list[dict]:
        midnight = datetime(2025, 12, 1, tzinfo=UTC)
        offsets = [timedelta(hours=hours) for hours in (-9000, -30, -1, 0, 0, 13)]
        offsets.append(timedelta(microseconds=-1))
        messages = [
            row
            | {"message_id": 10**10 + index, "sent_at": midnight + self.pick(offsets)}
            for index, row in enumerate(rows)
        ]
        messages += [self.pick(messages[:20]) for _ in range(len(rows) // 3)]
        self.random.shuffle(messages)
        return messages

    def uploads(self, sources: dict[str, list[dict]]) -> list[dict]:
        files = [
            (name, self.csv_file(name, sources[name]))
            for name in sources
            for _ in range(20)
        ]
        header = ",".join(EXTRACTS["customer_attributes"])
        edge_case_csvs = [
            *("", "\ufeff", "\r\n\n", header, f"\n\r\n{header}\n"),
            *(f"\ufeff\ufeff{header}", f"{header}\r"),
            f'{header},age,\nC1,"a\nb",1,2,3,4,5,6\nC2,x\ry,{2**63},3000000000, ,,7,8\r',
            f'{header}\nC1,"{"long, " * 20_000}",{"0" * 30}1, +5 ,\x0b7,2024-02-29\n \n,,,,,\n',
        ]
        files += [("customer_attributes", text) for text in edge_case_csvs]
        files += [("LOAN_LEDGER", files[0][1]), ("other", "a,b\n1,2\n3"), *files[:8]]
        return [
            {
                "upload_id": upload_id,
                "uploaded_at": datetime(2025, 12, 2, tzinfo=UTC),
                "target_table": target_table,
                "file_name": self.pick(["a.csv", "a.csv", "b.csv"]),
                "csv_text": text,
            }
            for upload_id, (target_table, text) in enumerate(files)
        ]

    def csv_file(self, table_name: str, rows: list[dict]) -> str:
        columns = [
            *EXTRACTS[table_name],
            *self.pick([[], ["note"], ["age", "balance"]]),
        ]
        self.random.shuffle(columns)
        columns = columns[self.pick([0, 0, 0, 0, 2]) :]
        lines = [",".join(self.pick([c, c.upper(), f' "{c}" ']) for c in columns)]
        for row in self.random.sample(rows, self.pick(range(8))):
            line = ",".join(self.field(row.get(column) or "") for column in columns)
            malformed_lines = [
                f"{line},",
                line.partition(",")[2],
                f'"{line}',
                f'{line}"x',
                f' "x"{line}',
            ]
            malformed_lines.append("")
            lines.append(self.cell(line, malformed_lines, 0.25))
        line_end = self.pick(["\n", "\r\n"])
        return (
            self.pick(["", "\ufeff"]) + line_end.join(lines) + self.pick(["", line_end])
        )

    def field(self, text: str) -> str:
        needs_quotes = "," in text or '"' in text or self.chance(0.1)
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

"""Synthetic test data for a small lender, with as many edge-case rows as ordinary ones.

Values are sampled from short lists so that ties, duplicates, nulls and the boundary values of every rule occur often.
All IDs, credit bureau records and spreadsheet lines, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)
OPEN_END = datetime(2100, 1, 1)

# Dates on and around the calendar bounds, the earliest notice date, the as-of date and the cutoffs, plus dates a year apart.
DAYS = [
    datetime.fromisoformat(day)
    for day in (
        "2016-10-03",
        "2016-10-04",
        "2016-12-31",
        "2017-01-01",
        "2019-11-30",
        "2020-02-29",
        "2020-11-28",
        "2020-11-29",
        "2021-11-29",
        "2022-06-30",
        "2022-07-30",
        "2023-06-29",
        "2023-06-30",
        "2023-10-04",
        "2024-06-29",
        "2024-09-30",
        "2024-10-01",
        "2024-10-03",
        "2024-10-04",
        "2025-07-05",
        "2025-07-06",
        "2025-09-03",
        "2025-10-02",
        "2025-10-03",
        "2025-10-04",
        "2025-12-31",
        "2026-01-01",
    )
]

CODES = [
    (1, "action", "SECOND_OFFICIAL_REMINDER", None, None),
    (2, "action", "SEND_USER_DOWNGRADE_EMAIL", None, None),
    (3, "action", "ACCOUNT_CLOSED_EMAIL", None, None),
    (4, "action", None, 5, None),
    (5, "step", "SEND CLOSURE EMAIL", None, None),
    (6, "step", "SECOND OFFICIAL NOTIFICATION", None, None),
    (7, "step", None, None, None),
    (8, "task", "mail", 5, None),
    (9, "task", "push", 6, None),
    (10, "task", "nameless step", 7, None),
    (11, "task", "parent is no step", 1, None),
    (
        12,
        "template",
        "TRANSACTION_BASED_INSTALMENT_LOAN_COLLECTION_PROCESS_ACTION_FOUR",
        None,
        None,
    ),
    (13, "template", "Plan", None, "repayment_plans"),
    (14, "loan", "Plan", None, "repayment_plans"),
    (15, "loan", "Plan", None, "repayment_plans"),
    (16, "loan", "Crédit", None, "consumer_credit"),
    (17, "loan", "Crédit", None, "installment_loans"),
    (18, "loan", "Buffer", None, None),
    (19, "loan", None, None, "repayment_plans"),
]

FEATURES = [
    None,
    "",
    "[]",
    '{"reported_on":"2021-02-28","claim":{"cents":-12},"entries":[]}',
    '{"reported_on":"2021-02-30","claim":{"cents":1.0},"entries":{},"nachmeldegrund":7}',
    '{"reported_on":"2021-2-3","claim":{"cents":"5"},"entries":[1,{"a":[2]},null]}',
    '{"claim":{"cents":9223372036854775808},"nachmeldegrund":"gelöscht"}',
    '{"claim":[1],"nachmeldegrund":"gel\\u00f6scht"}',
    '{"update":{"nachmeldegrund":"x"},"erledigungsvermerk":"ja"}',
    '{"erledigungsvermerk":"ja","claim":{"cents":',
    '{"reported_on":"2021-02-28"} {}',
]

SHEET_DATES = [
    "",
    " ",
    "31/02/2021",
    "soon",
    "29.11.2020",
    '" 4-10-2023 9:05 "',
    "3/10/2025 23:59:59",
    "1/1/17",
]


class EdgeCaseDataGenerator:
    """Generates rows for every source table from a single random seed."""

    def __init__(self, seed: int, size: int = 150) -> None:
        self.random = random.Random(seed)
        self.size = size
        self.users = [
            "",
            " u1",
            "U1",
            "ü",
            "￮",
            "\U0001f600",
            *(f"u{index}" for index in range(size - 6)),
        ]

    def tables(self) -> dict[str, list[tuple]]:
        """Return the generated rows keyed by table name."""
        return {
            "bank_users": [
                self.bank_user(index, user_id)
                for index, user_id in enumerate(self.users)
            ],
            "code_book": CODES,
            "limit_history": self.rows(5, self.limit_change),
            "limit_history_legacy": self.rows(6, self.legacy_revision),
            "daily_overdraft": self.repeated(self.rows(90, self.snapshot)),
            "collection_log": self.repeated(self.rows(5, self.collection_event)),
            "insolvency": self.rows(0.4, self.case),
            "arrears": self.repeated(
                self.rows(0.8, lambda _: (self.user(), self.time(), self.end()))
            ),
            "loan_history": self.repeated(self.rows(4, self.loan_revision)),
            "ledger_txn": self.rows(3, self.booking),
            "bureau_log": self.repeated(self.rows(12, self.bureau_answer)),
            "plan_tracker": self.rows(0.6, self.sheet_line),
        }

    def rows(self, rows_per_user: float, row_factory) -> list[tuple]:
        row_ids = self.random.sample(
            range(-5000, 50000), int(self.size * rows_per_user)
        )
        return [row_factory(row_id) for row_id in row_ids]

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.sample(rows, len(rows) // 8)

    def pick(self, *values):
        return self.random.choice(values)

    def maybe(self, value):
        return None if self.random.random() < 0.07 else value

    def key(self, prefix: str, keys_per_user: float = 1) -> str | None:
        return self.maybe(
            f"{prefix}{self.random.randrange(int(self.size * keys_per_user))}"
        )

    def user(self) -> str | None:
        return self.maybe(
            "u0" if self.random.random() < 0.15 else self.pick(*self.users, "stranger")
        )

    def time(self, days=DAYS) -> datetime | None:
        offset = self.pick(
            timedelta(0), timedelta(0), TICK, timedelta(hours=12), DAY - TICK
        )
        return self.maybe(self.pick(*days) + offset)

    def end(self) -> datetime | None:
        return self.pick(OPEN_END, self.time(), self.time())

    def cents(self) -> int | None:
        return self.maybe(self.pick(0, 1, 2000, 10000, 10000, 10020, 1100000, -10000))

    def money(self) -> Decimal | None:
        return self.maybe(
            Decimal(
                self.pick(
                    "0", "0", "19", "25", "95", "95.19", "100", "100.01", "-100", "7000"
                )
            )
        )

    def flag(self) -> bool | None:
        return self.pick(True, False, None)

    def sign_up(self, user_index: int) -> datetime | None:
        return self.maybe(datetime(2016, 1, 1) + user_index * 9 // 10 * TICK)

    def bank_user(self, user_index: int, user_id: str) -> tuple:
        account_types = ("CURRENT_ACCOUNT", "CURRENT_ACCOUNT", "SAVINGS", None)
        accounts = [
            self.maybe(
                (
                    self.key("a"),
                    self.key("c", 1.2),
                    self.key("i"),
                    self.flag(),
                    self.pick(*account_types),
                )
            )
            for _ in range(self.pick(0, 1, 1, 2, 3))
        ]
        closure = self.maybe(
            (
                self.flag(),
                self.flag(),
                self.flag(),
                self.maybe("AML"),
                self.maybe(date(2022, 1, 2)),
            )
        )
        return (
            user_id,
            self.sign_up(user_index),
            self.maybe(accounts + accounts[: self.pick(0, 0, 1)]),
            self.flag(),
            self.pick(None, self.time()),
            closure,
            self.pick(True, *[False, None] * 6),
            self.flag(),
            self.money(),
        )

    def limit_change(self, seq: int) -> tuple:
        status = self.pick(*["ENABLED"] * 6, "DISABLED", "enabled", "ENABLED ", None)
        created_at = self.time([*DAYS[8:], OPEN_END])
        return (
            seq,
            self.user(),
            created_at,
            status,
            self.cents(),
            self.cents(),
            self.cents(),
        )

    def legacy_revision(self, seq: int) -> tuple:
        user_created_at = self.sign_up(self.random.randrange(self.size))
        enabled = self.pick(1, 1, 1, 0, None)
        return (
            seq,
            user_created_at,
            self.time(DAYS[2:16]),
            self.end(),
            enabled,
            self.cents(),
            self.cents(),
            self.cents(),
        )

    def snapshot(self, _: int) -> tuple:
        end_time = self.pick(
            *[self.pick(*DAYS) + DAY - TICK] * 3, self.time() or DAYS[0]
        )
        timeframe = self.pick(*["day"] * 8, "week", "Day")
        flag = self.pick(1, 1, 1, 1, 0, None)
        return (
            self.user() or "u0",
            end_time,
            timeframe,
            flag,
            self.cents(),
            self.money(),
            self.pick(*DAYS[::9]),
        )

    def collection_event(self, log_id: int) -> tuple:
        feed = self.pick("status", "action", "action_v2", "notice", "plan", "other")
        status = self.pick(
            "BO_2nd_Official_Notice",
            "BO_Revocation_Premium",
            "Account_closed",
            "account_closed",
            None,
        )
        code = self.maybe(self.pick(*range(1, 14), 12, 12, 99))
        return (
            log_id,
            feed,
            self.user(),
            self.key("a"),
            self.time(),
            self.pick(1, 1, 2, None),
            code,
            status,
        )

    def case(self, case_id: int) -> tuple:
        roles = ("RESPONDENT", "RESPONDENT", "CLAIMANT", None)
        parties = [
            self.maybe((self.user(), self.pick(*roles), self.time()))
            for _ in range(self.pick(0, 1, 2, 4))
        ]
        return case_id, self.time(), self.maybe(parties)

    def loan_key(self) -> str:
        loan_number = self.random.randrange(self.size)
        return f"{loan_number:032x}" if loan_number % 5 else f"short-key-{loan_number}"

    def loan_revision(self, _: int) -> tuple:
        loan_name = self.pick(
            "Plan", "Plan", "Plan", "Crédit", "Buffer", "unknown", None
        )
        state = self.pick("ACTIVE", "CLOSED_WRITTEN_OFF", None)
        balances = (self.money(), *(self.money() or Decimal(0) for _ in range(4)))
        return (
            self.loan_key(),
            self.user(),
            self.key("c"),
            loan_name,
            state,
            self.time(),
            *balances,
            self.time(),
            self.end(),
        )

    def booking(self, txn_id: int) -> tuple:
        return (
            txn_id,
            self.pick("loan", "overdraft"),
            self.maybe(self.loan_key()),
            self.user(),
            self.pick("WRITE_OFF", "WRITE_OFF", "RECOVERY", None),
            self.pick("AML", "DUNNING", "FRAUD", None),
            self.pick(None, None, "undone"),
            self.time(),
            self.money(),
        )

    def bureau_answer(self, log_id: int) -> tuple:
        provider = self.pick(
            "BUREAU1", "BUREAU1_V2", "BUREAU2", "BUREAU2_V2", "bureau1", None
        )
        rating = self.pick("A", "C", "N", "O", "P", "P ", "AB", "Q", None)
        code = self.pick("EV", "S3", "ev", None)
        record_type = self.pick("score", "feature")
        return (
            log_id,
            record_type,
            self.user(),
            self.time(),
            provider,
            rating,
            code,
            self.pick(*FEATURES),
        )

    def sheet_line(self, line_no: int) -> tuple:
        reason = self.pick(
            "",
            '""',
            "plain \\",
            '"a ""quote"", a\nbreak"',
            '""""',
            '"open',
            'stray"',
            "too,many",
        )
        return (
            line_no,
            f"7,{self.pick('Running', ' ', '')},{self.user() or ''},{reason},{self.pick(*SHEET_DATES)}",
        )

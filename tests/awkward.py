"""Generate input tables with the edge cases that their schemas allow.

All data is synthetic, including the malformed lines. The data is skewed: one hot key accounts for a
third of the payments and logs, many of them duplicates of a single row.
"""

import random
from datetime import date, timedelta

from lapsewise.periods import date_code
from lapsewise.sources.schemas import COUNTERS
from tests.helpers import Record, label, make_upload_lines, log, member, payment

HOT_KEY_USER = "shared"
EDGE_CASE_IDS = [
    "Ab",
    "aB",
    "007",
    "7",
    " padded ",
    'com,ma"quote',
    "line\nbreak",
    "#x",
    "ü😀",
    "￿",
]
USERS = [HOT_KEY_USER, *EDGE_CASE_IDS, *[f"user{number}" for number in range(190)]]

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
INVALID_DATES = [
    0,
    -1,
    201611,
    9991231,
    20170229,
    20161301,
    20160431,
    20170200,
    99999999,
    INT_MAX,
]
EDGE_CASE_DATES = [
    10000101,
    15821010,
    19700101,
    20000229,
    20041231,
    20150101,
    20310505,
    99991231,
]
GENDERS = [
    "",
    "NA",
    "Male",
    " male",
    "ｍａｌｅ",
    "it's",
    "a\\b",
    "${x}",
    "cr\r\nlf",
    "Unknown",
]
MALFORMED_FIELDS = [
    "",
    " ",
    "abc",
    "１２",
    "1e3",
    "+5",
    "1.",
    ".5",
    "-",
    "1234567890",
    "2017-0401",
    "1\n",
]
INVALID_FEATURE_NAMES = ["is_churn", "BD", "x y"]


class _TestDataGenerator(random.Random):
    def sometimes(self, default, edge_cases, probability=0.04):
        return self.choice(edge_cases) if self.random() < probability else default

    def with_nulls(self, row: Record) -> Record:
        return {
            k: v if k == "msno" else self.sometimes(v, [None], 0.02)
            for k, v in row.items()
        }

    def day(self) -> date:
        return date(2017, 3, 31) - timedelta(
            days=self.randrange(self.choice([100, 300, 820]))
        )

    def coded(self, day: date) -> int:
        return self.sometimes(date_code(day), INVALID_DATES + EDGE_CASE_DATES)

    def member(self, msno: str) -> Record:
        row = member(
            msno,
            city=self.sometimes(self.choice([1, 1, 4, 13]), [-3, 0, 22]),
            bd=self.sometimes(
                self.randrange(18, 40), [0, 10, 100, 101, INT_MIN, INT_MAX], 0.2
            ),
            gender=self.sometimes(self.choice(["male", "female", None]), GENDERS, 0.25),
            registered_via=self.choice([-1, 3, 7, 7, 13]),
            registration_init_time=self.sometimes(self.coded(self.day()), [20170131]),
        )
        return self.with_nulls(row)

    def payment(self, msno: str) -> Record:
        transaction_date = self.day()
        expiry_date = transaction_date + timedelta(
            days=self.choice([30, 30, 30, 31, 29, 7, 0, -5, 90])
        )
        price = self.sometimes(
            self.choice([149, 149, 99, 0]), [INT_MAX, INT_MIN], 0.003
        )
        row = payment(
            msno,
            self.coded(transaction_date),
            self.coded(expiry_date),
            payment_method_id=self.sometimes(
                self.choice([1, 36, 41, 45]), [0, 46, 64, 65, -1]
            ),
            payment_plan_days=self.choice([30, 30, 30, 0, 7, 410, -1]),
            plan_list_price=price,
            actual_amount_paid=self.sometimes(
                price, [0, 35, 149, 500, 1788, -149], 0.3
            ),
            is_auto_renew=self.sometimes(self.randrange(2), [2]),
            is_cancel=self.sometimes(0, [1, 1, 2], 0.1),
        )
        return self.with_nulls(row)

    def log(self, msno: str) -> Record:
        counters = {
            n: self.sometimes(self.randrange(40), [-128, 10**12], 0.01)
            for n in COUNTERS
        }
        outliers = [-5.0, 0.0, 1e5, 1e10, self.uniform(-9e15, 9e15)]
        seconds = self.sometimes(round(self.lognormvariate(8, 1), 3), outliers, 0.02)
        return self.with_nulls(
            log(msno, self.coded(self.day()), **counters, total_secs=seconds)
        )

    def facts(self, make_row, count: int) -> list[Record]:
        users = self.sample(USERS, 185)
        rows = [make_row(self.choice(users)) for _ in range(count)]
        rows += [make_row(HOT_KEY_USER) for _ in range(count // 4)]
        rows += [rows[-1]] * (count // 4) + self.sample(rows, count // 20)
        self.shuffle(rows)
        return rows

    def line(self, row: Record) -> str | None:
        fields = []
        for name, value in row.items():
            text = "" if value is None else str(value)
            if name.endswith(("_date", "_time")):
                text = self.sometimes(text, [f"{text[:4]}-{text[4:6]}-{text[6:]}"], 0.3)
            dirty_values = [*MALFORMED_FIELDS, f" {text}\r", f"{text}.50", f"\t{text}"]
            fields.append(self.sometimes(text, dirty_values))
        text = ",".join(fields)
        malformed_lines = [
            None,
            "",
            " \r ",
            text + ",",
            text[:9],
            text * 50,
            text.replace(",", ";"),
        ]
        return self.sometimes(text, malformed_lines, 0.1)

    def delivery(self) -> list[Record]:
        row_factories = {
            "payments": self.payment,
            "user_logs": self.log,
            "members": self.member,
            "labels": lambda msno: label(msno, self.choice([0, 1, 1, 2])),
            "Payments": self.payment,
        }
        upload_lines = []
        for feed, make_row in row_factories.items():
            for line_count in (1, 60, 140):
                raw_lines = [
                    self.line(make_row(self.choice(USERS))) for _ in range(line_count)
                ]
                upload_lines += make_upload_lines(
                    feed, *raw_lines, first_id=len(upload_lines) + 1
                )
        return upload_lines

    def prediction(self, prediction_id: int) -> Record:
        return {
            "prediction_id": prediction_id,
            "model_version": (
                "lonely" if prediction_id == 0 else self.choice(["v1", "V1", "v2"])
            ),
            "batch_id": prediction_id // 16,
            "msno": HOT_KEY_USER if prediction_id % 3 == 0 else self.choice(USERS),
            "probability": self.sometimes(
                round(self.random(), 2), [None, 0.0, 0.5, 1.0], 0.2
            ),
        }

    def weight(self, feature: str) -> Record:
        spread = 0.0 if feature == "sum_num_25" else self.uniform(0.5, 50)
        return {
            "feature": feature,
            "center": 0.5,
            "spread": spread,
            "weight": self.gauss(0, 1),
        }

    def matrix(self, name: str, n_rows: int, n_cols: int) -> Record:
        cells = [self.gauss(0, 0.6) for _ in range(n_rows * n_cols)]
        return {"tensor_name": name, "n_rows": n_rows, "n_cols": n_cols, "cells": cells}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[Record]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _TestDataGenerator(seed)
    edge_users = USERS[: len(EDGE_CASE_IDS) + 1]
    regular_users = USERS[len(EDGE_CASE_IDS) + 1 :]
    feature_names = "intercept city city_4 city_-3 city_99 bd avg_num_50 sum_num_25 payment_method_id_45"
    return {
        "members": [
            generator.member(msno)
            for msno in edge_users + generator.sample(regular_users, 175)
        ],
        "churn_labels": [
            label(msno, int(generator.random() < 0.2))
            for msno in edge_users + generator.sample(regular_users, 150)
        ],
        "payments": generator.facts(generator.payment, 2000),
        "payments_v2": generator.facts(generator.payment, 200),
        "user_logs": generator.facts(generator.log, 3000),
        "user_logs_v2": generator.facts(generator.log, 600),
        "upload_lines": generator.delivery(),
        "served_predictions": [generator.prediction(i) for i in range(900)],
        "linear_weights": [
            generator.weight(name)
            for name in feature_names.split() + INVALID_FEATURE_NAMES
        ],
        "network_weights": [
            generator.matrix("kernel", 7, 64),
            generator.matrix("recurrent_kernel", 16, 64),
            generator.matrix("bias", 1, 64),
            generator.matrix("output_kernel", 16, 1),
            generator.matrix("output_bias", 1, 1),
        ],
    }

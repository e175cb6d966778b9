"""Randomly generated synthetic hospital extracts with a high density of edge cases.

Timestamps cluster around study period boundaries, midnight, year end and daylight saving transitions.
Every nullable column contains nulls, rows are duplicated, and keys are skewed: one patient and one drug
account for a third of their tables.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from wardlens.sources import schemas

EDGE_CASE_DATES = "2019-04-19 2019-04-23 2019-10-27 2019-12-30 2020-03-23 2020-03-29 2020-05-08 2020-09-06".split()
ONE_MICROSECOND = timedelta(microseconds=1)
TIMES_OF_DAY = [
    timedelta(0),
    ONE_MICROSECOND,
    timedelta(minutes=90),
    timedelta(hours=9),
    timedelta(hours=14),
    timedelta(1) - ONE_MICROSECOND,
]
DURATIONS = [
    timedelta(hours=hours)
    for hours in (-30, -1, 0, 0.5, 1, 1, 5, 5, 10, 15, 24, 24, 48, 75, 200, 720)
]
DURATIONS.append(timedelta(hours=1) - ONE_MICROSECOND)

SPECIALTIES = ["Oncology"] * 12 + [
    "oncology",
    "Cardiology",
    "Other/missing",
    *(f"Unit {n}" for n in range(24)),
]
DRUG_CLASSES = [
    "Infection",
    "Infection",
    "Skin",
    "SKIN",
    "Skin 2",
    "Eye / ear",
    "Eye, ear",
    "Ingredient",
    "Émetics",
    "",
]
DRUG_NAMES = ["ALPHAMIR 5 MG"] * 9 + [
    "HYPNOVEX",
    "PARENTERAL MIX",
    "DUMMY DRUG",
    "dummy drug",
    "HOME DELIVERY",
    "",
]
PRINCIPAL_PROBLEMS = [
    "",
    " padded ",
    "NA",
    'says "ouch", twice',
    "two\nlines",
    "naïve 😷",
    "back\\slash",
]

# Deliberately malformed admission CSV lines.
VALID_CSV_LINE = (
    "7,70,2020-03-29 01:30:00,2020-03-30 10:00:00,Inpatient,Renal,Planned,Home,"
)
CSV_LINES = [
    VALID_CSV_LINE,
    VALID_CSV_LINE + '" a, ""b"" "',
    VALID_CSV_LINE + '"NA"',
    VALID_CSV_LINE + 'stray " quote',
    VALID_CSV_LINE + '"unclosed',
    VALID_CSV_LINE + ' "padded outside"',
    VALID_CSV_LINE + "one,too many",
    VALID_CSV_LINE + '"' + 'long ""note"", ' * 2000 + '"',
    VALID_CSV_LINE.replace("7,70", ' 007 ,"NA"'),
    VALID_CSV_LINE.replace("7,70", "-7,70"),
    VALID_CSV_LINE.replace("7,70", "9223372036854775807,70"),
    VALID_CSV_LINE.replace("7,70", "9223372036854775808,70"),
    VALID_CSV_LINE.replace("7,70", ",70"),
    VALID_CSV_LINE.replace("7,70", "NA,7.0"),
    VALID_CSV_LINE.replace("03-30", "02-30"),
    VALID_CSV_LINE.replace("03-30", "3-30"),
    VALID_CSV_LINE.replace("10:00:00", "24:00:00"),
    ",".join(schemas.STAY_SCHEMA.names),
    "7,70",
    "   ",
    "",
    None,
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def often_first(self, num_keys: int) -> int:
        return 0 if self.random.random() < 1 / 3 else self.random.randrange(num_keys)

    def span(self) -> dict:
        day = datetime.fromisoformat(self.random.choice(EDGE_CASE_DATES)) + timedelta(
            self.random.randint(-3, 3)
        )
        start = day + self.random.choice(TIMES_OF_DAY)
        end = start + self.random.choice(DURATIONS)
        return {
            "project_id": self.often_first(60),
            "start_datetime": start,
            "end_datetime": end,
        }

    def stay(self) -> dict:
        return {
            **self.span(),
            "encounter_key": self.random.randrange(400),
            "patient_class": self.random.choice(["Day Case", "Inpatient"]),
            "hospital_service": self.random.choice(
                ["Renal", "Renal", "Renal ", "Heart", ""]
            ),
            "admission_type": self.random.choice(
                ["Planned"] * 20 + ["Urgent", "Other/missing"]
            ),
            "admission_source": self.random.choice(["Home", "home"]),
            "principal_problem": self.random.choice(PRINCIPAL_PROBLEMS),
        }

    def episode(self, stay: dict) -> dict:
        start = stay["start_datetime"] or self.span()["start_datetime"]
        return {
            "project_id": stay["project_id"],
            "encounter_key": stay["encounter_key"],
            "start_datetime": start + self.random.choice(DURATIONS),
            "consultant_code": f"C{self.often_first(90)}",
            "spect_nat_code": self.random.choice([None, None, "N1", "N2", ""]),
            "spect_nat_name": self.random.choice([None, None, "Main one", "Main two"]),
            "tfc_code": f"{self.random.randrange(9):03d}",
            "tfc_name": self.random.choice(SPECIALTIES),
            "directorate": self.random.choice(["North", "South"]),
        }

    def dose(self) -> dict:
        return {
            **self.span(),
            "drug_code": f"{self.often_first(32):03d}",
            "drug_name": self.random.choice(DRUG_NAMES),
        }

    def order(self) -> dict:
        order = self.dose()
        drug_code = int(order["drug_code"]) % 30
        return {
            **order,
            "drug_code": f"{drug_code:03d}",
            schemas.THERAPEUTIC_CLASS: DRUG_CLASSES[drug_code % len(DRUG_CLASSES)],
            schemas.PHARMACEUTICAL_CLASS: f"Family {drug_code % 4}",
            schemas.PHARMACEUTICAL_SUBCLASS: "Type 1",
            schemas.ORDER_MODE: self.random.choice(
                ["Inpatient"] * 5 + ["Outpatient", "inpatient"]
            ),
            "admins_this_period": self.random.choice([0, 0, 1, 2, 9, -1]),
        }

    def booking(self) -> dict:
        return {
            **self.span(),
            "procedure_cancelled": self.random.choice([0, 0, 0, 1]),
            "procedure_not_performed": self.random.choice([0, 0, 0, 0, 1, 2]),
            "number_of_procedures": self.random.randrange(4),
        }

    def patient(self) -> dict:
        birth_dates = [
            date(1900, 1, 1),
            date(1995, 3, 23),
            date(2010, 2, 28),
            date(2016, 2, 29),
            date(2020, 1, 1),
        ]
        date_of_birth = self.random.choice(birth_dates) + timedelta(
            self.random.randint(0, 2)
        )
        return {"sex": self.random.choice("MMFFm"), "date_of_birth": date_of_birth}

    def legacy_stay(self) -> dict:
        span = self.span()
        offset = timedelta(weeks=52 * self.random.randint(2, 4))
        shifted_times = {
            column: span[column] - offset
            for column in ("start_datetime", "end_datetime")
        }
        return {
            **span,
            **shifted_times,
            "admission_type": "PLANNED",
            "ward_code": "W01",
        }

    def amendment(self) -> dict:
        return {
            **self.stay(),
            "change_type": self.random.choice(
                ["upsert"] * 5 + ["delete", "delete", "UPSERT"]
            ),
        }

    def holed(self, rows: list[dict]) -> list[dict]:
        return [
            {
                column: None if self.random.random() < 0.04 else value
                for column, value in row.items()
            }
            for row in rows
        ]

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def table(self, row_factory, num_rows: int) -> list[dict]:
        return self.repeated(self.holed([row_factory() for _ in range(num_rows)]))

    def numbered(self, rows: list[dict], id_column: str) -> list[dict]:
        row_ids = self.random.sample(range(10 * len(rows)), len(rows))
        return [{**row, id_column: row_id} for row, row_id in zip(rows, row_ids)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    stays = generator.table(generator.stay, 700)
    episodes = generator.table(
        lambda: generator.episode(generator.random.choice(stays)), 1100
    )
    amendments = [
        {**row, "changed_at": datetime(2020, 10, generator.random.randint(1, 3))}
        for row in generator.numbered(
            generator.table(generator.amendment, 400), "amendment_id"
        )
    ]
    patients = generator.table(generator.patient, 50)
    lines = [
        {"file_name": "a.csv", "line_no": n, "line": line}
        for n, line in enumerate(["header", *CSV_LINES], 1)
    ]
    return {
        schemas.ADMISSIONS: generator.numbered(stays, "src_row"),
        schemas.EPISODES: generator.numbered(episodes, "src_row"),
        schemas.ORDERS: generator.table(generator.order, 1200),
        schemas.DOSES: generator.table(generator.dose, 2000),
        schemas.THEATRE: generator.table(generator.booking, 400),
        schemas.DEMOGRAPHICS: [
            {**row, "project_id": project_id} for project_id, row in enumerate(patients)
        ],
        schemas.LEGACY_ADMISSIONS: generator.table(generator.legacy_stay, 400),
        schemas.AMENDMENTS: generator.repeated(amendments),
        schemas.ADMISSION_LINES: lines,
        schemas.HOLIDAYS: [
            {"holiday_date": day} for day in ("2019-04-19", "2020-05-08", "2020-05-08")
        ],
    }

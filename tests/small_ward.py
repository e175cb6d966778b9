"""Eight synthetic admissions around the cut-off date, small enough to verify the study results by hand."""

from __future__ import annotations

from wardlens.sources import schemas


def _make_march_2020_rows(columns: str, *rows: tuple) -> list[dict]:
    def expand_timestamp(name: str, value):
        return f"2020-03-{value}" if name.endswith("_datetime") and value else value

    return [
        {
            name: expand_timestamp(name, value)
            for name, value in zip(columns.split(), row)
        }
        for row in rows
    ]


TABLES = {
    schemas.ADMISSIONS: _make_march_2020_rows(
        "src_row project_id encounter_key start_datetime end_datetime",
        (1, 1, 11, "20 10:00", "24 09:00"),
        (2, 2, 12, "23 08:00", "23 08:30"),
        (3, 2, 13, "23 10:00", "23 16:00"),
        (4, 3, 14, "21 08:00", "21 11:00"),
        (5, 3, 15, "21 13:00", "21 17:00"),
        (6, 4, 16, "22 23:00", None),
        (7, 5, 17, "23 09:00", "23 09:20"),
        (8, None, 18, "25 09:00", "30 09:00"),
    ),
    schemas.EPISODES: _make_march_2020_rows(
        "src_row project_id encounter_key start_datetime tfc_name",
        (1, 1, 11, "21 09:00", "Cardiology"),
        (2, 1, 11, "20 10:00", "Oncology"),
        (3, 2, 12, "23 08:00", "Renal"),
        (4, 2, 13, "23 10:00", "Renal"),
        (5, 3, 14, "21 08:00", "Cardiology"),
        (6, 3, 15, "21 13:00", "Cardiology"),
        (7, 5, 17, "23 09:00", "Renal"),
    ),
    schemas.DEMOGRAPHICS: _make_march_2020_rows(
        "project_id date_of_birth sex",
        (1, "2010-03-20", "M"),
        (2, "2015-03-23", "F"),
        (3, "2012-01-01", "F"),
        (4, "2020-03-25", "M"),
        (5, "1990-01-01", "F"),
    ),
    schemas.ORDERS: _make_march_2020_rows(
        f"project_id start_datetime drug_code drug_name {schemas.THERAPEUTIC_CLASS} {schemas.ORDER_MODE} "
        "admins_this_period",
        (1, "20 12:00", "d1", "AMOXICILLIN", "Infection", "Inpatient", 3),
        (1, "20 08:00", "d1", "AMOXICILLIN", "Infection", "Inpatient", None),
        (1, "21 12:00", "d2", "PN BAG", None, "Inpatient", 1),
        (1, "21 13:00", "d3", "DUMMY DRUG", None, "Inpatient", 1),
        (2, "23 11:00", "d4", "SALINE", None, "Inpatient", 2),
        (2, "23 12:00", "d1", "AMOXICILLIN", "Infection", "Outpatient", 5),
    ),
    schemas.DOSES: _make_march_2020_rows(
        "project_id start_datetime drug_code drug_name",
        (1, "20 13:00", "d1", "AMOXICILLIN"),
        (1, "20 21:00", "d1", "AMOXICILLIN"),
        (1, "21 12:30", "d2", "PN BAG"),
        (1, "24 15:00", "d1", "AMOXICILLIN"),
        (5, "23 09:10", "d1", "AMOXICILLIN"),
    ),
    schemas.THEATRE: _make_march_2020_rows(
        "project_id start_datetime end_datetime procedure_cancelled procedure_not_performed number_of_procedures",
        (1, "21 09:00", "21 10:30", 0, 0, 2),
        (1, "22 09:00", "22 09:00", 0, 0, 1),
        (2, "23 11:00", "23 12:00", 1, 0, 1),
    ),
}

"""Input table names and schemas. ``project_id`` is the patient identifier throughout."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ADMISSIONS = "patient_hospital_admissions"
EPISODES = "patient_episodes"
ORDERS = "patient_medication_orders"
DOSES = "patient_medication_admins"
THEATRE = "patient_theatre_list"
DEMOGRAPHICS = "patient_demographics"
LEGACY_ADMISSIONS = "legacy_admissions"
AMENDMENTS = "admission_amendments"
ADMISSION_LINES = "admission_csv_lines"
HOLIDAYS = "bank_holidays"

STUDY_EXTRACTS = (ADMISSIONS, EPISODES, ORDERS, DOSES, THEATRE, DEMOGRAPHICS)

IDENTIFIERS = ("src_row", "project_id", "encounter_key")
THERAPEUTIC_CLASS = "drug_therapeutic_class_name"
PHARMACEUTICAL_CLASS = "drug_pharmaceutical_class_name"
PHARMACEUTICAL_SUBCLASS = "drug_pharmaceutical_subclass_name"
DRUG_CLASSES = (THERAPEUTIC_CLASS, PHARMACEUTICAL_CLASS, PHARMACEUTICAL_SUBCLASS)
ORDER_MODE = "medication_order_mode_name"

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()

_STAY = {
    "project_id": _LONG,
    "encounter_key": _LONG,
    "start_datetime": _TIME,
    "end_datetime": _TIME,
    "patient_class": _TEXT,
    "hospital_service": _TEXT,
    "admission_type": _TEXT,
    "admission_source": _TEXT,
    "principal_problem": _TEXT,
}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STAY_SCHEMA = _schema(**_STAY)

SCHEMAS = {
    ADMISSIONS: _schema(src_row=_LONG, **_STAY),
    EPISODES: _schema(
        src_row=_LONG,
        project_id=_LONG,
        encounter_key=_LONG,
        start_datetime=_TIME,
        consultant_code=_TEXT,
        spect_nat_code=_TEXT,
        spect_nat_name=_TEXT,
        tfc_code=_TEXT,
        tfc_name=_TEXT,
        directorate=_TEXT,
    ),
    ORDERS: _schema(
        project_id=_LONG,
        start_datetime=_TIME,
        end_datetime=_TIME,
        drug_code=_TEXT,
        drug_name=_TEXT,
        drug_therapeutic_class_name=_TEXT,
        drug_pharmaceutical_class_name=_TEXT,
        drug_pharmaceutical_subclass_name=_TEXT,
        medication_order_mode_name=_TEXT,
        admins_this_period=_LONG,
    ),
    DOSES: _schema(
        project_id=_LONG,
        drug_code=_TEXT,
        drug_name=_TEXT,
        start_datetime=_TIME,
        end_datetime=_TIME,
    ),
    THEATRE: _schema(
        project_id=_LONG,
        start_datetime=_TIME,
        end_datetime=_TIME,
        procedure_cancelled=_INT,
        procedure_not_performed=_INT,
        number_of_procedures=_INT,
    ),
    DEMOGRAPHICS: _schema(project_id=_LONG, sex=_TEXT, date_of_birth=_DATE),
    LEGACY_ADMISSIONS: _schema(
        project_id=_LONG,
        admission_type=_TEXT,
        ward_code=_TEXT,
        end_datetime=_TIME,
        start_datetime=_TIME,
    ),
    AMENDMENTS: _schema(
        amendment_id=_LONG, changed_at=_TIME, change_type=_TEXT, **_STAY
    ),
    ADMISSION_LINES: _schema(file_name=_TEXT, line_no=_LONG, line=_TEXT),
    HOLIDAYS: _schema(holiday_date=_DATE),
}

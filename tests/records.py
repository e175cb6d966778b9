"""Test data builder for small sets of synthetic hospital records."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

from tests.support import write_extracts
from wardlens.sources import schemas

# Drug codes with their therapeutic and pharmaceutical classes.
DRUGS = {
    "penicillin": ("Infection", "Penicillins"),
    "macrolide": ("Infection", "Macrolides"),
    "unclassified": ("Infection", None),
    "painkiller": ("Pain", "Analgesics"),
}


class Records:
    """Builder for synthetic input tables.

    Patients default to female, born in 2010, unless registered before their first stay. Stay IDs start at 1.
    """

    def __init__(self, folder: Path) -> None:
        self._folder = folder
        self._tables = defaultdict(list)
        self._patients = {}

    def patient(
        self, patient_id: int, sex: str | None = "F", born: str = "2010-01-01"
    ) -> None:
        self._patients.setdefault(
            patient_id, {"project_id": patient_id, "sex": sex, "date_of_birth": born}
        )

    def stay(
        self,
        patient_id: int | None,
        start: str,
        end: str | None,
        specialty: str | None = None,
        **fields,
    ) -> int:
        stay_id = len(self._tables[schemas.ADMISSIONS]) + 1
        self._add(
            schemas.ADMISSIONS,
            patient_id,
            start,
            end_datetime=end,
            src_row=stay_id,
            encounter_key=stay_id,
            **fields,
        )
        self.episode(patient_id, stay_id, start, specialty)
        if patient_id is not None:
            self.patient(patient_id)
        return stay_id

    def episode(
        self, patient_id: int | None, stay_id: int, start: str, specialty: str | None
    ) -> None:
        src_row = len(self._tables[schemas.EPISODES])
        self._add(
            schemas.EPISODES,
            patient_id,
            start,
            src_row=src_row,
            encounter_key=stay_id,
            tfc_name=specialty,
        )

    def legacy_stay(
        self, patient_id: int, start: str, end: str | None, **fields
    ) -> None:
        self._add(
            schemas.LEGACY_ADMISSIONS, patient_id, start, end_datetime=end, **fields
        )

    def order(
        self,
        patient_id: int,
        start: str,
        drug: str = "painkiller",
        reported_doses: int = 0,
    ) -> None:
        details = {
            schemas.ORDER_MODE: "Inpatient",
            **dict(zip(schemas.DRUG_CLASSES, DRUGS[drug])),
        }
        self._add(
            schemas.ORDERS, patient_id, start, drug_code=drug, drug_name=drug, **details
        )
        self._tables[schemas.ORDERS][-1]["admins_this_period"] = reported_doses

    def doses(self, patient_id: int, start: str, *drugs: str | None) -> None:
        """Add one dose per drug. An old order for a dummy patient supplies each drug's classes."""
        for drug in drugs:
            self._add(schemas.DOSES, patient_id, start, drug_code=drug, drug_name=drug)
            if drug:
                self.order(-1, "2019-01-01 00:00", drug)

    def booking(
        self,
        patient_id: int,
        start: str,
        end: str | None,
        cancelled: int | None = 0,
        not_performed: int | None = 0,
        procedures: int | None = 1,
    ) -> None:
        outcome = {
            "procedure_cancelled": cancelled,
            "procedure_not_performed": not_performed,
        }
        self._add(
            schemas.THEATRE,
            patient_id,
            start,
            end_datetime=end,
            number_of_procedures=procedures,
            **outcome,
        )

    def holidays(self, *dates: str) -> None:
        self._tables[schemas.HOLIDAYS] += [{"holiday_date": date} for date in dates]

    def written(self) -> str:
        """Write the input folder and return its path."""
        return write_extracts(
            self._folder,
            {**self._tables, schemas.DEMOGRAPHICS: self._patients.values()},
        )

    def _add(self, table: str, patient_id: int | None, start: str, **fields) -> None:
        self._tables[table].append(
            {"project_id": patient_id, "start_datetime": start, **fields}
        )

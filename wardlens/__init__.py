"""Hospital activity and prescribing analytics on Apache Spark."""

from wardlens.plans.build import build_study_datasets
from wardlens.plans.report import study_report
from wardlens.plans.study import Study
from wardlens.session import build_session
from wardlens.settings import DrugRules, StudySettings
from wardlens.sources.store import TableStore

__all__ = [
    "DrugRules",
    "Study",
    "StudySettings",
    "TableStore",
    "build_session",
    "build_study_datasets",
    "study_report",
]

"""Display labels for report variables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.datasets.rates import CLASS_PREFIXES, DOSE_RATE_SCALE
from wardlens.functions.columns import nested_literal
from wardlens.operators.reshape import assign_unique_column_names
from wardlens.reports.cohort import MEASURE_LABELS
from wardlens.reports.weekly import BED_DAYS_PER, WEEKLY_LABELS
from wardlens.sources.schemas import THERAPEUTIC_CLASS

WEEKLY_TABLE = 1
CASE_MIX_TABLE = 2
SPECIALTY_TABLE = 3
DRUG_TABLE = 4


def variable_labels(report: DataFrame) -> DataFrame:
    """Return the display ``label`` for each table's variables and, for rates, the bed-day scale in ``per``.

    Drug classes use the same labels as their columns in the wide tables, so similar spellings remain distinct.
    """
    variables = report.select("report_table", "variable").distinct()
    table = F.col("report_table")
    variable = F.col("variable")
    mapped_label = nested_literal(WEEKLY_LABELS | MEASURE_LABELS, "map<string,string>")[
        variable
    ]
    measure_labels = variables.where(table != DRUG_TABLE).select(
        "*",
        F.when(table == SPECIALTY_TABLE, variable)
        .otherwise(mapped_label)
        .alias("label"),
        F.when(
            (table == WEEKLY_TABLE) & variable.endswith("_per_bed_days"), BED_DAYS_PER
        ).alias("per"),
    )
    prefix = F.lit(CLASS_PREFIXES[THERAPEUTIC_CLASS])
    drug_labels = assign_unique_column_names(
        variables.where(table == DRUG_TABLE), prefix, "variable"
    )
    return measure_labels.unionByName(
        drug_labels.drop("column_name").withColumn("per", F.lit(DOSE_RATE_SCALE))
    )

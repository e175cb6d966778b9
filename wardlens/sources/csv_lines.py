"""Parse admission records from raw CSV lines.

Spark's ``from_csv`` silently repairs stray quotes and pads short records. A corrupt line may have values
shifted between fields, so this module validates each line strictly and records the reason for any failure.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from wardlens.functions.text import clean_csv_field
from wardlens.sources.extracts import Extracts
from wardlens.sources.schemas import ADMISSION_LINES, STAY_SCHEMA
from wardlens.sources.scratch import materialize
from wardlens.sources.store import TableStore, quarantine_table_name
from wardlens.sources.validation import is_complete

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas. The
# possessive quantifiers keep matching linear and prevent a stack overflow on very long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Required format for each data type. Spark's casts alone would also accept signs and short forms.
_TYPE_PATTERNS = {
    LongType(): r"\A[0-9]+\z",
    TimestampNTZType(): r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}

LINE_ID = ["file_name", "line_no"]


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return clean_csv_field(F.when(field.startswith('"'), unquoted).otherwise(field))


def _cast_field(text: Column, field: StructField) -> Column:
    pattern = _TYPE_PATTERNS.get(field.dataType)
    return (
        F.when(text.rlike(pattern), text.try_cast(field.dataType))
        if pattern
        else text.try_cast(field.dataType)
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into typed columns and a ``status``, skipping headers and blank lines.

    The status is ``malformed``, ``bad_value``, ``missing_required`` or ``ok``, in that order of
    precedence. The parsed columns are null unless the status is ``ok``.
    """
    terminated_line = F.concat("line", F.lit(","))
    is_well_formed = terminated_line.rlike(
        rf"\A(?:{_FIELD_PATTERN},){{{len(schema)}}}\z"
    )
    raw_values = F.when(
        is_well_formed,
        F.transform(
            F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),")),
            _unquote_field,
        ),
    )
    raw_by_name = {
        name: F.col("_texts")[index] for index, name in enumerate(schema.names)
    }
    has_bad_value = reduce(
        or_,
        (text.isNotNull() & F.col(name).isNull() for name, text in raw_by_name.items()),
    )
    status = (
        F.when(F.col("_texts").isNull(), "malformed")
        .when(has_bad_value, "bad_value")
        .when(~is_complete(), "missing_required")
        .otherwise("ok")
    )
    return (
        lines_df.where((F.col("line_no") != 1) & (F.trim("line") != ""))
        .withColumn("_texts", raw_values)
        .withColumns(
            {
                field.name: _cast_field(raw_by_name[field.name], field)
                for field in schema
            }
        )
        .withColumn("status", status)
        .select(
            *lines_df.columns,
            "status",
            *(F.when(F.col("status") == "ok", F.col(n)).alias(n) for n in schema.names),
        )
    )


def parse_admission_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw admission lines, saving valid records and quarantining the rest with their original text."""
    parsed_df = materialize(
        parse_lines(Extracts(spark, data_dir).table(ADMISSION_LINES), STAY_SCHEMA)
    )
    is_ok = F.col("status") == "ok"
    store = TableStore(spark, output_dir)
    store.save(
        "parsed_admissions", parsed_df.where(is_ok).select(*LINE_ID, *STAY_SCHEMA.names)
    )
    store.save(
        quarantine_table_name(ADMISSION_LINES),
        parsed_df.where(~is_ok).select(*LINE_ID, "line", "status"),
    )
    return parsed_df.drop("line")

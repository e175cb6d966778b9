"""String matching and normalisation."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnOrName, as_column

NULL_MARKER = "NA"


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings (case-sensitive). Returns null for null text."""
    text = as_column(text)
    matches = [text.contains(substring) for substring in substrings]
    return reduce(or_, matches) if matches else F.when(text.isNotNull(), False)


def clean_csv_field(field: ColumnOrName) -> Column:
    """Trim surrounding spaces from a CSV field and convert empty or ``NA`` values to null."""
    value = F.trim(field)
    return F.when(~value.isin("", NULL_MARKER), value)


def snake_case(text: ColumnOrName) -> Column:
    """Convert text to lowercase ASCII words joined by single underscores, with no trailing underscore."""
    underscored = F.regexp_replace(
        F.translate(text, ascii_uppercase, ascii_lowercase), "[^a-z0-9]+", "_"
    )
    return F.regexp_replace(underscored, "_$", "")


def sentence_case(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def upper_ascii(text: ColumnOrName) -> Column:
    """Uppercase a-z only, so that symbols such as the micro sign in a drug strength keep their meaning."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)

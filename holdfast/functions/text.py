"""Surname cleaning helpers and strict parsers for numbers and CSV lines."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    right,
    split,
    substr,
    translate,
    when,
)
from pyspark.sql.types import DataType

from holdfast.functions.columns import ColumnOrName, as_column

# Replacement character left in a surname by a failed encoding conversion.
CORRUPTION_MARKER = "?"

# One CSV field: either fully quoted with inner quotes doubled, or free of quotes and commas. The
# quantifiers are possessive so that fields of any length match without backtracking.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def has_corruption_marker(
    text: ColumnOrName, marker: str = CORRUPTION_MARKER
) -> Column:
    """Return whether the text contains the corruption marker."""
    return as_column(text).contains(marker)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ends_with_ignore_case(text: ColumnOrName, suffix: str) -> Column:
    """Return whether the text ends with the suffix, using Unicode case-insensitive matching.

    Only the trailing characters are compared, whereas ``lower`` would convert the entire string.
    """
    return right(text, lit(len(suffix))).rlike(rf"(?iu)\A{re.escape(suffix)}\z")


def parse_number(text: ColumnOrName, pattern: str, data_type: DataType | str) -> Column:
    """Cast text to ``data_type`` if it fully matches the regex ``pattern`` and fits the type.

    Anything else gives null, including the exponents and padding that a plain cast would accept.
    """
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def split_csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, keeping their quotes. Return null if the quoting is invalid.

    Spark's CSV reader tolerates stray and unclosed quotes; here they make the line malformed.
    """
    line = as_column(line)
    is_well_formed = line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z")
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)


def unquote_csv_field(field: Column) -> Column:
    """Unquote a field from ``split_csv_fields``. Return null if it is empty."""
    inner = substr(field, lit(2), length(field) - 2)
    unquoted = when(field.startswith('"'), replace(inner, lit('""'), lit('"')))
    return when(~field.isin("", '""'), unquoted.otherwise(field))

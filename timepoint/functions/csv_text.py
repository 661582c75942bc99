"""Parse CSV files stored in a string column, where each value has its own header and dialect.

Spark's CSV reader requires a single schema for all input, so records and fields are extracted with regexes. All
quantifiers are possessive, which keeps matching linear and avoids stack overflows on files of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_PATTERN = r'(?:"[^"]*+")*+'
FILE_FIELD_PATTERN = QUOTED_PATTERN + r"(?:[^,\r\n]++|\r(?!\n))*+"
RECORD_PATTERN = (
    rf"(?:\A\uFEFF)?+({FILE_FIELD_PATTERN}(?:,{FILE_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
RECORD_FIELD_PATTERN = rf"({QUOTED_PATTERN}[^,]*+),"

UNSIGNED_INT_PATTERN = r"\A[0-9]{1,9}\z"


def split_csv_records(content_col: str) -> Column:
    """Split CSV content into an array of records, dropping the byte-order mark, line endings and empty lines."""
    return F.array_remove(F.regexp_extract_all(content_col, F.lit(RECORD_PATTERN)), "")


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into an array of fields, preserving quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(RECORD_FIELD_PATTERN)
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def unquoted(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def cast_text(text_col: str, data_type: str) -> Column:
    """Cast a string column to ``data_type``. Empty strings and ``int`` values that aren't plain digits become null."""
    value = F.col(text_col)
    return F.when(
        value.rlike(UNSIGNED_INT_PATTERN) if data_type == "int" else value != "",
        value.try_cast(data_type),
    )

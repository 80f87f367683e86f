"""Parse missing values, numbers, IDs and dates from string columns."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Strings that represent a missing value. These match the default NA values in pandas.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A cast alone is too lenient: it accepts `1d`, `0x1p3` and `NaN` as numbers, and `2020` as a date.
_NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"

SECONDS_PER_DAY = 86_400


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def normalize_missing(
    text: ColumnOrName, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Return the text, or null if it exactly matches a missing-value marker."""
    text = as_column(text)
    return F.when(~text.isin(list(markers)), text)


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def nullify_missing_markers(
    df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value markers with null in every string column."""
    if not markers:
        return df
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    # A SQL expression takes one Spark call per column, whereas `isin` takes one per marker.
    markers_sql = ", ".join(map(_sql_string_literal, markers))
    return df.withColumns(
        {
            name: F.expr(f"IF(`{name}` IN ({markers_sql}), NULL, `{name}`)")
            for name in string_cols
        }
    )


def is_number(text: ColumnOrName) -> Column:
    return as_column(text).rlike(_NUMBER_PATTERN)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal number or infinity as a double, returning null if invalid."""
    return F.when(is_number(text), as_column(text).try_cast("double"))


def parse_id(text: ColumnOrName) -> Column:
    """Parse a signed 64-bit integer, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DD calendar date, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def utc_day(moment: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be safely negated."""
    return F.coalesce(condition, F.lit(False))


def null_as_zero(count: ColumnOrName) -> Column:
    return F.coalesce(count, F.lit(0))

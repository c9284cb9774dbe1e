"""Parse the text cells of an export into timestamps and numbers.

Parsing never fails a job: invalid values become null, even in ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing values. A single dash is not one of them.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DAY_FIRST_TIME_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4}\s+\d\d?:\d\d?:\d\d?\z"
_PADDED_TIME_PATTERN = r"\A\d\d/\d\d/[12]\d{3} \d\d:\d\d:[0-5]\d\z"
# Spark's built-in cast is too permissive: it also accepts 1.5d, 0x1p3 and surrounding whitespace.
_NUMBER_PATTERN = (
    r"\A[+-]?(?:(?:\d[\d,]*+(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?))\z"
)


def is_missing(cell: Column) -> Column:
    """Check whether the cell is null or one of the ``NULL_MARKERS``."""
    return cell.isNull() | cell.isin(*NULL_MARKERS)


def matches_timestamp_format(cell: Column) -> Column:
    """Check whether the cell matches the timestamp format; cheaper than fully validating it."""
    return cell.rlike(_DAY_FIRST_TIME_PATTERN)


def parse_timestamp(cell: Column) -> Column:
    """Parse ``day/month/year hour:minute:second`` as a ``timestamp_ntz``, or null if invalid.

    Zero-padding is optional and second 60 rolls over. The session time zone is never applied, so
    timestamps in a daylight-saving gap are preserved.
    """
    day, month, year, time_part = (
        F.substring(cell, *span) for span in ((1, 2), (4, 2), (7, 4), (11, 9))
    )
    iso_text = F.concat(year, F.lit("-"), month, F.lit("-"), day, time_part)
    # Nearly all cells are fully zero-padded, and parsing those by position is twice as fast.
    fast_path = F.when(
        cell.rlike(_PADDED_TIME_PATTERN), iso_text.try_cast("timestamp_ntz")
    )
    return fast_path.when(matches_timestamp_format(cell), _parse_timestamp_fields(cell))


def parse_measure(cell: Column, decimal_comma: bool = False) -> Column:
    """Parse the cell as a double, or null if invalid. Exponents and infinities are valid.

    A comma after an integer digit is a thousands separator, so ``12,5`` is 125. With
    ``decimal_comma``, the decimal and thousands separators are swapped, so ``1.234,5`` is 1234.5.
    """
    text = F.translate(cell, ".,", ",.") if decimal_comma else cell
    is_valid = text.rlike(_NUMBER_PATTERN) & ~text.contains(",,")
    return F.when(is_valid, F.replace(text, F.lit(",")).try_cast("double"))


def _parse_timestamp_fields(cell: Column) -> Column:
    year_and_time = F.substring_index(cell, "/", -1)
    fields = (
        F.substring(year_and_time, 1, 4),
        F.split_part(cell, F.lit("/"), F.lit(2)),
        F.substring_index(cell, "/", 1),
        F.substring_index(F.substr(year_and_time, F.lit(6)), ":", 1),
        F.split_part(cell, F.lit(":"), F.lit(2)),
        F.substring_index(cell, ":", -1),
    )
    return F.try_make_timestamp_ntz(*(field.try_cast("int") for field in fields))

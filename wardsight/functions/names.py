"""Column expressions for parsing file paths and patient ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parent_folder(path_col: str) -> Column:
    """Return the part of the path before the last '/', or '' if it contains no '/'."""
    return F.regexp_extract(path_col, r"(?s)^(.*)/", 1)


def file_stem(path_col: str, suffix: str) -> Column:
    """Return the path's file name with ``suffix`` removed."""
    return F.regexp_replace(
        F.substring_index(path_col, "/", -1), rf"\Q{suffix}\E\z", ""
    )


def extract_last_number(column: str) -> Column:
    """Extract the last digit sequence from a string column, without leading zeros, or null if there are no digits.

    The result is a string because ids can contain numbers that overflow every integer type.
    """
    digits = F.reverse(F.regexp_substr(F.reverse(column), F.lit("[0-9]+")))
    return F.regexp_replace(digits, "^0+(?=[0-9])", "")


def numeric_sort_key(column: str) -> Column:
    """Return a string key that sorts ids numerically by `extract_last_number`, nulls last, breaking ties by id."""
    number = extract_last_number(column)
    length_prefixed = F.concat(F.lpad(F.length(number).cast("string"), 10, "0"), number)
    return F.concat(F.coalesce(length_prefixed, F.lit("none")), column)

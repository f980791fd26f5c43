"""Text formatting for views and counts. Nothing is quoted or escaped; null prints as ``null``."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, col, concat, format_string, lit

from saltsieve.functions.keys import NULL_TEXT, fill_null_text
from saltsieve.functions.user_sets import to_sorted_set

# Line formats expected by downstream consumers of the text output.
VIEW_FORMAT = "PageView{platform='%s', userId='%s'}"
ACCUMULATOR_FORMAT = "PageViewAccumulator{f0=%s, f1=%s, f2=%s}"
COUNT_FORMAT = "(%s,%s,%s)"


def format_view_line() -> Column:
    """Format ``platform`` and ``user_id`` as a text line."""
    return _format_line(VIEW_FORMAT, col("platform"), col("user_id"))


def format_accumulator_line() -> Column:
    """Format ``salted_key``, ``view_count`` and ``user_ids`` as a text line."""
    return _format_line(
        ACCUMULATOR_FORMAT, col("salted_key"), col("view_count"), _format_user_ids()
    )


def format_count_line() -> Column:
    """Format ``platform``, ``view_count`` and ``user_ids`` as a text line."""
    return _format_line(
        COUNT_FORMAT, col("platform"), col("view_count"), _format_user_ids()
    )


def _format_user_ids() -> Column:
    joined_ids = array_join(to_sorted_set("user_ids"), ", ", NULL_TEXT)
    return concat(lit("["), joined_ids, lit("]"))


def _format_line(template: str, *values: Column) -> Column:
    string_values = (fill_null_text(value.cast("string")) for value in values)
    return format_string(template, *string_values).alias("line")

"""String and array column expressions for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat_ws,
    floor,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
    when,
)

# A word is a run of characters other than ASCII whitespace.
WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_CHUNK_CHARS = 256


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regex pattern."""
    return regexp_count(text, lit(pattern)).cast("bigint")


def split_into_chunks(text: Column) -> Column:
    """Split text into an array of fixed-size chunks for ``chunked_substring``."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)


def chunked_substring(
    chunks: Column, start: Column, end: Column | None = None
) -> Column:
    """Return the code points of chunked text from ``start`` up to ``end``, or to the end of the text.

    ``substring`` scans from the start of the string, so taking many substrings of a long text would
    be quadratic. This reads only the chunks that the range spans.
    """
    end = size(chunks) * _CHUNK_CHARS if end is None else end
    chunk_indices = sequence(
        *(floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end))
    )
    joined_chunks = concat_ws("", transform(chunk_indices, lambda i: get(chunks, i)))
    return substring(joined_chunks, start % _CHUNK_CHARS + 1, end - start)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A separate column would not guarantee this: the optimizer may inline its expression at every
    reference, including inside a lambda that runs for each array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. ``combine`` must be associative.

    Appending to an array copies it, so a naive scan is quadratic. This instead makes O(log n)
    passes, doubling the stride each time (Hillis and Steele, 1986).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(initial: Column) -> Column:
        return aggregate(index_range(length(F.bin(size(initial)))), initial, scan_step)

    return evaluate_once(values, scan)

"""Grouping keys and salting expressions that distribute hot keys across workers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    expr,
    floor,
    isnull,
    lit,
    md5,
    pmod,
    rand,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    xxhash64,
)

# Salted key format: "<platform>@<salt>" with 20 salts. A null platform is written as "null".
NUM_SALTS = 20
SALT_SEPARATOR = "@"
NULL_TEXT = "null"

SORT_PREFIX_COLUMN = "_lead"


def fill_null_text(text: str | Column) -> Column:
    """Replace null values with the string ``null``."""
    return coalesce(text, lit(NULL_TEXT))


def platform_key() -> Column:
    """Return the ``platform`` grouping key, with nulls replaced by the string ``null``."""
    return fill_null_text("platform").alias("platform")


def key_hash(*columns: str) -> Column:
    """Return a 64-bit key hash that distinguishes nulls by position and from non-null values."""
    return xxhash64(*(part for name in columns for part in (isnull(name), col(name))))


def sort_prefix(*key_columns: str | Column) -> Column:
    """Return a key hash to use as the first grouping column in sort-based aggregations.

    Groups are unchanged, but the sort compares numbers instead of strings with long common prefixes.
    """
    return xxhash64(*key_columns).alias(SORT_PREFIX_COLUMN)


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for an integer column without making a JVM call per value."""
    literals = ", ".join(f"{value}L" for value in values)
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)


def portable_hash(text: str | Column) -> Column:
    """Return the first 32 bits of a string's MD5 digest, which is reproducible outside Spark.

    Null is hashed as the empty string.
    """
    return conv(substring(md5(coalesce(text, lit(""))), 1, 8), 16, 10).cast("bigint")


def random_salt(salts: int = NUM_SALTS, seed: int | None = None) -> Column:
    """Return a random salt per row, so that even identical rows are distributed."""
    return floor(rand(seed) * _validate_num_salts(salts)).cast("int")


def hash_salt(column: str | Column, salts: int = NUM_SALTS) -> Column:
    """Return a deterministic salt, so that equal values get the same salt."""
    return pmod(xxhash64(column), _validate_num_salts(salts)).cast("int")


def portable_salt(text: str | Column, salts: int = NUM_SALTS) -> Column:
    """Return a deterministic salt based on ``portable_hash``, for use outside the job."""
    return (portable_hash(text) % _validate_num_salts(salts)).cast("int")


def salted_key(platform: str | Column, salt: Column) -> Column:
    """Build a key of the form ``<platform>@<salt>``."""
    return concat(fill_null_text(platform), lit(SALT_SEPARATOR), salt.cast("string"))


def salted_key_prefix(key: str | Column) -> Column:
    """Return the part of a salted key before the first ``@``, or the whole key if it has none.

    This truncates platforms that contain ``@``, which is why the operators keep the salt in a
    separate column where possible.
    """
    return substring_index(key, SALT_SEPARATOR, 1)


def strip_salt(key: str | Column) -> Column:
    """Remove the suffix added by ``salted_key``, preserving any ``@`` in the platform."""
    return regexp_replace(key, SALT_SEPARATOR + r"[0-9]+\z", "")


def has_valid_salt(key: str | Column, salts: int = NUM_SALTS) -> Column:
    """Check whether a key ends with an in-range salt in ``salted_key`` format. False for null."""
    digits = regexp_extract(key, SALT_SEPARATOR + r"(0|[1-9][0-9]*)\z", 1)
    return coalesce(digits.try_cast("int") < salts, lit(False))


def _validate_num_salts(salts: int) -> int:
    if salts < 1:
        raise ValueError(f"at least one salt is needed, got {salts}")
    return salts

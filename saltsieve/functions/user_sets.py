"""User sets represented as arrays or sketches. A null user id counts as a regular member."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    collect_list,
    collect_set,
    concat,
    flatten,
    hll_sketch_agg,
    isnull,
    lit,
    sort_array,
    when,
)

from saltsieve.functions.keys import key_hash

# A sketch has 2^13 registers: at most 8 KB, with a standard error of about 1.15%.
SKETCH_PRECISION = 13


def collect_users(user_col: str) -> Column:
    """Collect a group's distinct users, unordered. Unlike ``collect_set``, this preserves null."""
    non_null_users = collect_set(user_col)
    return when(
        bool_or(isnull(user_col)), concat(array(lit(None)), non_null_users)
    ).otherwise(non_null_users)


def sort_users(users: str | Column) -> Column:
    """Sort users in byte order, nulls first."""
    return sort_array(users)


def to_sorted_set(users: str | Column) -> Column:
    """Deduplicate an array and sort it in byte order, nulls first. A null array stays null."""
    return sort_users(array_distinct(users))


def union_disjoint_sets(users: str | Column) -> Column:
    """Aggregate sets into their sorted union. The sets must be disjoint."""
    return sort_users(flatten(collect_list(users)))


def hll_sketch(*key_columns: str) -> Column:
    """Aggregate the distinct values of a key into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(key_hash(*key_columns), SKETCH_PRECISION)

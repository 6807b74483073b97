"""Column expressions over the five taxonomy levels.

The levels are unrolled rather than iterated with higher-order array functions, which keeps these
expressions eligible for Spark's code generation.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct, when

from shelfmark.conventions import LEVELS


def count_leading_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions before the first false or null one."""
    count = lit(0)
    for condition in reversed(list(conditions)):
        count = when(condition, count + 1).otherwise(0)
    return count


def level_array(value_fn: Callable[[int], Column]) -> Column:
    """Build an array with one value per level."""
    return array(*[value_fn(level) for level in LEVELS])


def explode_levels(
    level_column: str, columns_fn: Callable[[int], Mapping[str, Column]]
) -> Column:
    """Generate one row per level in a ``select``, with the level number and the given columns."""

    def build_struct(level: int) -> Column:
        columns = {level_column: lit(level), **columns_fn(level)}
        return struct(*[column.alias(name) for name, column in columns.items()])

    return inline(level_array(build_struct))

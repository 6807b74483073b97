"""Column expressions for target and feature vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_insert,
    array_repeat,
    concat,
    flatten,
    format_string,
    lit,
    raise_error,
    sequence,
    transform,
    when,
)


def one_hot(index: Column, size: int) -> Column:
    """Return a float vector of length ``size`` with 1 at the 0-based ``index``, 0 elsewhere."""
    zeros = array_repeat(lit(0).cast("float"), size - 1)
    vector = array_insert(zeros, index + 1, lit(1).cast("float"))
    message = format_string(f"class id %s is not one of {size} classes", index)
    return when(index.between(0, size - 1), vector).otherwise(raise_error(message))


def multi_hot(indices: Column, size: int) -> Column:
    """Return a double vector of length ``size`` with 1 at the 0-based ``indices``, 0 elsewhere."""
    all_indices = sequence(lit(0), lit(size - 1))
    return transform(
        all_indices, lambda index: array_contains(indices, index).cast("double")
    )


def pad(values: Column, length: int, pad_value: Column) -> Column:
    """Right-pad an array to ``length`` elements."""
    return concat(values, array_repeat(pad_value, length - F.size(values)))


def flatten_by_channel(token_states: Column, length: int) -> Column:
    """Zero-pad token vectors to ``length`` tokens and flatten them in channel-major order."""
    zero = lit(0).cast("float")

    def extract_channel(_: Column, index: Column) -> Column:
        return pad(transform(token_states, lambda token: token[index]), length, zero)

    return flatten(transform(token_states[0], extract_channel))

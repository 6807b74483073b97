"""Column expressions for logits, stored as one array of raw class scores per level."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    concat,
    exp,
    flatten,
    lit,
    log,
    transform,
    when,
)


def all_finite(logits: Column) -> Column:
    """Return whether the logits for all levels are present and contain no NaN or infinity."""
    values = flatten(logits)
    # Spark sorts NaN above infinity, so checking the maximum catches both.
    is_finite = (array_max(values) < math.inf) & (array_min(values) > -math.inf)
    return logits.isNotNull() & is_finite


def argmax(scores: Column) -> Column:
    """Return the 0-based index of the highest score, choosing the first on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def cross_entropy(scores: Column, target: Column) -> Column:
    """Compute numerically stable softmax cross-entropy against a class id, in double precision."""

    def compute_loss(max_score: Column) -> Column:
        sum_exp = aggregate(
            scores, lit(0.0), lambda acc, score: acc + exp(score - max_score)
        )
        return log(sum_exp) + (max_score - scores[target])

    # Wrap the maximum in a one-element array so it is computed once instead of once per class.
    return transform(array(array_max(scores).cast("double")), compute_loss)[0]


def format_class_ids(class_ids: Sequence[Column]) -> Column:
    """Zero-pad class ids to two digits and concatenate them: 1, 0 and 12 give ``010012``."""
    return concat(
        *[
            concat(when(class_id < 10, "0").otherwise(""), class_id.cast("string"))
            for class_id in class_ids
        ]
    )

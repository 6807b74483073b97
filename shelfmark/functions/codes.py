"""Column expressions for category codes, which have one two-character segment per level."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    lit,
    regexp_extract_all,
    size,
    substring,
    when,
)

from shelfmark.conventions import DEPTH, LEVELS, SEGMENT_WIDTH, UNKNOWN
from shelfmark.functions.levels import count_leading_true

MAX_CODE_LENGTH = DEPTH * SEGMENT_WIDTH


def is_valid_code(code: Column) -> Column:
    """Return whether a code consists of one to five complete segments."""
    return F.length(code).isin([level * SEGMENT_WIDTH for level in LEVELS])


def code_depth(code: Column) -> Column:
    """Return the number of complete segments in a code."""
    return (F.length(code) / SEGMENT_WIDTH).cast("int")


def split_segments(code: Column) -> Column:
    """Split a code into segments, including any trailing partial segment.

    The result is padded with nulls to five elements. Longer arrays are not truncated.
    """
    segments = regexp_extract_all(code, lit(f"(?s).{{1,{SEGMENT_WIDTH}}}"), 0)
    return concat(
        segments, array_repeat(lit(None).cast("string"), DEPTH - size(segments))
    )


def class_at(code: Column, level: int) -> Column:
    """Return the segment at ``level``, or UNKNOWN if the code is too short."""
    end = level * SEGMENT_WIDTH
    segment = substring(code, end - SEGMENT_WIDTH + 1, SEGMENT_WIDTH)
    return when(F.length(code) < end, UNKNOWN).otherwise(segment)


def prefix(code: Column, depth: int) -> Column:
    """Truncate a code to its first ``depth`` levels."""
    return substring(code, 1, depth * SEGMENT_WIDTH)


def ancestor_codes(code: Column) -> Column:
    """Return a code's ancestors from the top level down, followed by the code itself."""
    return F.slice(
        array(*[prefix(code, level) for level in LEVELS]), 1, code_depth(code)
    )


def common_prefix_depth(left: Column, right: Column) -> Column:
    """Return the number of complete segments in the common prefix of two codes."""
    length = F.length(left)
    return count_leading_true(
        (length >= level * SEGMENT_WIDTH)
        & (prefix(left, level) == prefix(right, level))
        for level in LEVELS
    )


def join_classes(classes: Sequence[Column]) -> Column:
    """Concatenate per-level classes into a code, stopping before the first UNKNOWN."""
    code = lit("")
    for segment in reversed(classes):
        code = when(segment == UNKNOWN, "").otherwise(concat(segment, code))
    return code

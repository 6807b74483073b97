"""Operations on the taxonomy sheet, which has one row per path and a code and name per level."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    explode,
    lag,
    length,
    lit,
    struct,
    when,
)

from shelfmark.bounded import broadcast_if_small
from shelfmark.conventions import DEPTH, LEVELS, SEGMENT_WIDTH
from shelfmark.functions.codes import (
    code_depth,
    is_valid_code,
    ancestor_codes,
    prefix,
    common_prefix_depth,
)
from shelfmark.functions.levels import explode_levels
from shelfmark.functions.text import is_non_empty
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ranking import first_per_key

# Separator between category names in a breadcrumb.
PATH_SEPARATOR = " > "


def build_breadcrumbs(sheet: DataFrame) -> DataFrame:
    """Build one breadcrumb per ``level_no`` and ``code`` from the first row containing the code.

    Missing and odd-length codes are dropped. A missing name produces an empty path segment.
    """

    def level_fields(level: int) -> dict[str, Column]:
        names = array(*[_name_at(path_level) for path_level in range(1, level + 1)])
        return {
            "code": _code_at(level),
            "breadcrumb": array_join(names, PATH_SEPARATOR, ""),
        }

    code = col("code")
    exploded = sheet.select("row_id", explode_levels("level_no", level_fields)).filter(
        is_non_empty(code) & (length(code) % SEGMENT_WIDTH == 0)
    )
    return first_per_key(exploded, ["level_no", "code"], ["row_id"]).drop("row_id")


def build_tree_nodes(sheet: DataFrame) -> DataFrame:
    """Return ``code`` and ``breadcrumb`` for codes whose length matches their level."""
    length_matches_level = length("code") == col("level_no") * SEGMENT_WIDTH
    return (
        build_breadcrumbs(sheet)
        .filter(length_matches_level)
        .select("code", "breadcrumb")
    )


def find_sheet_problems(sheet: DataFrame) -> DataFrame:
    """Report data quality issues that flattening would hide, by row, level and ``problem``."""

    def level_fields(level: int) -> dict[str, Column]:
        descendant_codes = [
            _null_if_empty(_code_at(i)) for i in range(level + 1, DEPTH + 1)
        ]
        null_string = lit(None).cast("string")
        return {
            "code": _null_if_empty(_code_at(level)),
            "name": _null_if_empty(_name_at(level)),
            "parent": _null_if_empty(_code_at(level - 1)) if level > 1 else null_string,
            "deeper_code": coalesce(*descendant_codes, null_string),
        }

    code = col("code")
    name = col("name")
    node_key = ["level_no", "code"]
    exploded = sheet.select("row_id", explode_levels("level_no", level_fields))
    named_nodes = exploded.filter(code.isNotNull() & name.isNotNull())
    first_names = first_per_key(named_nodes, node_key, ["row_id"]).select(
        *node_key, name.alias("first_name")
    )
    checks = {
        "missing_code": code.isNull() & col("deeper_code").isNotNull(),
        "wrong_length": length(code) != col("level_no") * SEGMENT_WIDTH,
        "wrong_parent": ~code.startswith(col("parent")),
        "missing_name": code.isNotNull() & name.isNull(),
        "other_name": name != col("first_name"),
    }
    problems = array(
        *[when(condition, problem) for problem, condition in checks.items()]
    )
    return (
        lookup_join(exploded, first_names, node_key)
        .select("row_id", "level_no", explode(problems).alias("problem"), code)
        .filter(col("problem").isNotNull())
    )


def with_known_ancestor(df: DataFrame, nodes: DataFrame, code_col: str) -> DataFrame:
    """Add ``known_code`` and ``breadcrumb`` from the longest prefix of ``code_col`` in ``nodes``.

    Levels are predicted independently, so a predicted code may not exist in the taxonomy. The
    ``in_taxonomy`` column indicates whether it does.
    """
    node_lookup = broadcast_if_small(nodes)
    joined = df
    for level in LEVELS:
        node = struct("code", "breadcrumb").alias(f"_node_{level}")
        prefix_lookup = node_lookup.select(col("code").alias("_prefix"), node)
        joined = joined.withColumn("_prefix", prefix(col(code_col), level))
        joined = lookup_join(joined, prefix_lookup, ["_prefix"])
    deepest_node = coalesce(*[f"_node_{level}" for level in reversed(LEVELS)])
    return joined.select(
        *df.columns,
        deepest_node["code"].alias("known_code"),
        deepest_node["breadcrumb"].alias("breadcrumb"),
        coalesce(deepest_node["code"] == col(code_col), lit(False)).alias(
            "in_taxonomy"
        ),
    )


def roll_up(extract: DataFrame, nodes: DataFrame) -> DataFrame:
    """Roll up label, distinct text and receipt counts for every code in the extract or taxonomy.

    Labels are pre-aggregated by text id and code, so even a hot text has at most one row per code.
    Once sorted, a text's codes under any node are adjacent, and only the first contributes to that
    node's distinct text count. Rows can therefore be exploded to their ancestors last, and only
    each task's partial aggregates per node are shuffled.
    """
    text_id, label_code, code = map(
        col, ["verified_ocr_value_id", "category_code", "code"]
    )
    text_window = Window.partitionBy(text_id, prefix(label_code, 1)).orderBy(label_code)
    is_first_occurrence = code_depth(code) > col("counted_depth")
    totals = (
        extract.filter(is_valid_code(label_code))
        .groupBy(text_id, label_code)
        .agg(count("*").alias("labels"), F.sum("sum_receipts").alias("sum_receipts"))
        .withColumn("previous_code", lag(label_code).over(text_window))
        .withColumn(
            "counted_depth", common_prefix_depth(label_code, col("previous_code"))
        )
        .withColumn("code", explode(ancestor_codes(label_code)))
        .groupBy("code")
        .agg(
            F.sum("labels").alias("label_count"),
            F.sum(when(code == label_code, col("labels"))).alias("own_count"),
            count(when(is_first_occurrence, text_id)).alias("text_count"),
            F.sum("sum_receipts").alias("sum_receipts"),
        )
    )
    count_cols = ["label_count", "own_count", "text_count", "sum_receipts"]
    return (
        totals.join(nodes, "code", "full")
        .select(
            "code", code_depth(col("code")).alias("level_no"), "breadcrumb", *count_cols
        )
        .fillna(0, subset=count_cols)
    )


def _code_at(level: int) -> Column:
    return col(f"level{level}_code")


def _name_at(level: int) -> Column:
    return col(f"level{level}_name")


def _null_if_empty(column: Column) -> Column:
    return when(column != "", column)

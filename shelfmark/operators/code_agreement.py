"""Evaluate stored machine-assigned codes against human labels, without using logits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from shelfmark.functions.codes import code_depth, is_valid_code, ancestor_codes, prefix
from shelfmark.operators.metrics import aggregate_by_depth
from shelfmark.operators.outcomes import EXACT_SCORE_DEPTH
from shelfmark.operators.trusted import HUMAN_SOURCE, MACHINE_SOURCE, TEXT_KEY


def exact_score_from_codes(
    observations: DataFrame, limit: int = EXACT_SCORE_DEPTH
) -> DataFrame:
    """Compute the exact score by depth over all (machine, human) code pairs for the same text.

    A pair matches if the machine code starts with the human code, truncated to the evaluated
    depth and to at most ``limit`` levels.

    Pairs are counted without being materialized. For each text and taxonomy node, the number of
    machine codes under the node times the number of human codes under it gives the number of pairs
    that agree down to that node. At the root (the empty prefix), this is the total pair count.
    """
    source = col("category_info_source")
    code = col("category_code")
    node = col("node")
    is_human = source == HUMAN_SOURCE
    node_counts = (
        observations.filter(
            source.isin(MACHINE_SOURCE, HUMAN_SOURCE) & is_valid_code(code)
        )
        .filter(
            col("mapping_group_id").isNotNull()
            & col("verified_ocr_value_id").isNotNull()
        )
        .select(*TEXT_KEY, source, code)
        .distinct()
        .withColumn(
            "node", explode(array_append(ancestor_codes(prefix(code, limit)), ""))
        )
        .groupBy(*TEXT_KEY, node)
        .agg(
            count_if(~is_human).alias("machine_codes"),
            count_if(is_human).alias("true_passing"),
            count_if(is_human & (code == node)).alias("true_ending"),
        )
    )
    level = code_depth(node)

    def count_matching_pairs(depth: int) -> Column:
        capped_depth = min(depth, limit)
        human_code_count = when(level == capped_depth, col("true_passing")).when(
            level < capped_depth, col("true_ending")
        )
        return coalesce(F.sum(col("machine_codes") * human_code_count), lit(0))

    total_pairs = count_matching_pairs(0)
    aggregations = {
        "pair_count": lambda _: total_pairs,
        "match_count": count_matching_pairs,
    }
    return (
        aggregate_by_depth(node_counts, [], aggregations)
        .drop("row_count")
        .withColumn("score", try_divide("match_count", "pair_count"))
    )

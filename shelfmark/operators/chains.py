"""Resolve transitive OCR corrections, where a correction points to another misread value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from shelfmark.operators.joins import semi_join, lookup_join
from shelfmark.operators.ranking import first_per_key
from shelfmark.workspace import materialize, materialize_observed


def resolve_chains(mappings_df: DataFrame) -> DataFrame:
    """Resolve each misread id to its final corrected id and text, with the number of ``hops``.

    An id's outgoing edge is its first mapping with both ids non-null. An id with no outgoing edge,
    or with a self-loop, is terminal. Ids that never reach a terminal id are flagged ``cyclic``.

    Uses pointer doubling: each iteration extends every unresolved path by the whole path of its
    current target, so a chain of n edges takes about log2(n) iterations, each writing only the
    previously unresolved paths. A chain has an id at every distance from its terminal id, so once
    an iteration resolves no paths, all remaining paths are cyclic.
    """
    paths_df, newly_resolved_count, unresolved_count = _checkpoint_paths(
        _initial_paths(mappings_df)
    )
    resolved_df = paths_df.filter("finished")
    unresolved_df = paths_df.filter("NOT finished")
    # Most paths resolve immediately and have no incoming edges; prune them to avoid rereading them.
    suffixes_df = materialize(
        semi_join(
            resolved_df,
            unresolved_df.select(col("reached").alias("ocr_value_id")).distinct(),
        )
    )
    while newly_resolved_count and unresolved_count:
        paths_df, newly_resolved_count, unresolved_count = _checkpoint_paths(
            _extend(unresolved_df, suffixes_df.unionByName(unresolved_df))
        )
        resolved_df = resolved_df.unionByName(paths_df.filter("finished"))
        suffixes_df = suffixes_df.unionByName(paths_df.filter("finished"))
        unresolved_df = paths_df.filter("NOT finished")

    is_resolved = col("finished")
    return resolved_df.unionByName(unresolved_df).select(
        "ocr_value_id",
        when(is_resolved, col("reached")).alias("final_id"),
        when(is_resolved, col("text")).alias("final_text"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("cyclic"),
    )


def _initial_paths(mappings_df: DataFrame) -> DataFrame:
    """Build a single-edge path for each id, marked ``finished`` if its target is terminal."""
    source_id = col("ocr_value_id")
    target_id = col("reached")
    candidates_df = mappings_df.select(
        "row_id",
        source_id,
        col("ocr_value_id_correct").alias("reached"),
        col("correct_desc").alias("text"),
    ).filter(source_id.isNotNull() & target_id.isNotNull())
    edges_df = first_per_key(candidates_df, ["ocr_value_id"], ["row_id"])
    non_terminal_df = edges_df.filter(source_id != target_id).select(
        source_id.alias("reached"), lit(True).alias("leads_on")
    )
    return lookup_join(edges_df, non_terminal_df, ["reached"]).select(
        source_id,
        target_id,
        "text",
        (source_id != target_id).cast("bigint").alias("hops"),
        col("leads_on").isNull().alias("finished"),
    )


def _extend(unresolved_df: DataFrame, all_paths_df: DataFrame) -> DataFrame:
    prefixes_df = unresolved_df.select(
        "ocr_value_id", col("reached").alias("via"), col("hops").alias("hops_so_far")
    )
    suffixes_df = all_paths_df.withColumnRenamed("ocr_value_id", "via")
    return (
        lookup_join(prefixes_df, suffixes_df, ["via"], "inner")
        .withColumn("hops", col("hops_so_far") + col("hops"))
        .select(*unresolved_df.columns)
    )


def _checkpoint_paths(paths_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize paths to truncate lineage, counting resolved and unresolved paths on write."""
    materialized_df, counts = materialize_observed(
        paths_df, finished=count_if("finished"), all=count("*")
    )
    return materialized_df, counts["finished"], counts["all"] - counts["finished"]

"""Build the label vocabulary and encode category codes with it.

A class is identified by its level and segment, regardless of its parent. It has two ids:
``label_id`` is sequential across all levels, and ``class_id`` restarts from 0 in each level.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    try_element_at,
    when,
)

from shelfmark.bounded import compute_once, coalesce_if_in_memory
from shelfmark.conventions import (
    DEPTH,
    LEVEL_COLUMNS,
    LEVELS,
    TRAIN,
    UNKNOWN,
    UNSEEN,
    VALIDATION,
)
from shelfmark.functions.codes import class_at, split_segments
from shelfmark.functions.levels import count_leading_true, level_array, explode_levels
from shelfmark.functions.vectors import multi_hot, one_hot
from shelfmark.operators.joins import lookup_join

CLASS_KEY = ["level_no", "cat"]
# Spark scans map literals linearly, so vocabularies larger than this are looked up with joins.
MAX_INLINE_CLASSES = 1_000


def split_levels(rows: DataFrame, code: str = "category_code") -> DataFrame:
    """Split a code into a ``segments`` array and columns ``segment_1`` to ``segment_5``."""
    segments = col("segments")
    return rows.withColumn("segments", split_segments(col(code))).withColumns(
        {f"segment_{level}": segments[level - 1] for level in LEVELS}
    )


def category_counts(records: DataFrame) -> DataFrame:
    """Return the ``record_count`` per ``category``."""
    return records.groupBy("category").agg(count("*").alias("record_count"))


def class_counts(categories: DataFrame) -> DataFrame:
    """Aggregate ``category_counts`` to a ``record_count`` per class, always including UNKNOWN."""
    code = col("category")
    record_count = col("record_count")
    observed_classes = coalesce_if_in_memory(categories).select(
        explode_levels("level_no", lambda level: {"cat": class_at(code, level)}),
        record_count,
    )
    unknown_classes = categories.sparkSession.range(
        1, DEPTH + 1, numPartitions=1
    ).select(col("id").cast("int"), lit(UNKNOWN), lit(0))
    classes = observed_classes.union(unknown_classes.coalesce(1))
    return classes.groupBy(*CLASS_KEY).agg(F.sum(record_count).alias("record_count"))


def level_layout(classes: DataFrame) -> DataFrame:
    """Return each level's ``num_classes`` and label id range ``[start_id, end_id)``."""
    level_no = col("level_no")
    cumulative_counts = classes.agg(
        array(*[count_if(level_no <= level) for level in range(DEPTH + 1)])
        .cast("array<int>")
        .alias("ends")
    )
    offsets = col("ends")
    return cumulative_counts.select(
        explode_levels(
            "level_no",
            lambda level: {"start_id": offsets[level - 1], "end_id": offsets[level]},
        )
    ).withColumn("num_classes", col("end_id") - col("start_id"))


def with_class_ids(classes: DataFrame, order_by: str = "label_id") -> DataFrame:
    """Add ``class_id``, the 0-based rank within a level.

    Window partitions stay small at any record count: a level has at most one class per
    two-character segment.
    """
    level_window = Window.partitionBy("level_no").orderBy(order_by)
    return classes.withColumn("class_id", row_number().over(level_window) - 1)


def build_vocabulary(categories: DataFrame) -> DataFrame:
    """Assign ids to the classes in ``category_counts``, ordered by level and then code point.

    Each class is replicated into the window partitions of deeper levels, so that each level can
    compute its id offset. Partition size is bounded by the alphabet: 505 classes for numeric codes.
    """
    level_no = col("level_no")
    partition_level = col("seen_from")
    label_id = (
        row_number().over(Window.partitionBy(partition_level).orderBy(*CLASS_KEY)) - 1
    )
    level_offset = count_if(level_no < partition_level).over(
        Window.partitionBy(partition_level)
    )
    return (
        class_counts(categories)
        .withColumn("seen_from", explode(sequence(level_no, lit(DEPTH))))
        .withColumns(
            {"label_id": label_id, "class_id": (label_id - level_offset).cast("int")}
        )
        .filter(level_no == partition_level)
        .select(*CLASS_KEY, "label_id", "class_id")
    )


def encode_categories(
    rows: DataFrame, vocabulary: DataFrame, ids: str = "class_id"
) -> DataFrame:
    """Encode ``category`` as ``level_1`` to ``level_5`` using the vocabulary's ``ids`` column.

    Out-of-vocabulary segments are encoded as null, never as UNKNOWN. A small vocabulary is inlined
    as one map literal per level. For a larger one, level and segment are concatenated into a single
    join key, so that the five joins reuse one broadcast.
    """
    vocabulary = compute_once(vocabulary)
    if vocabulary.isLocal():
        classes = vocabulary.select(*CLASS_KEY, ids).take(MAX_INLINE_CLASSES + 1)
        if len(classes) <= MAX_INLINE_CLASSES:
            return rows.withColumns(
                {f"level_{level}": _id_at(level, classes) for level in LEVELS}
            )
        vocabulary = broadcast(vocabulary)

    lookup = vocabulary.select(
        concat_ws(":", *CLASS_KEY).alias("_class"), col(ids).cast("int")
    )
    encoded = rows
    for level, name in zip(LEVELS, LEVEL_COLUMNS):
        join_key = concat_ws(":", lit(level), class_at(col("category"), level))
        encoded = encoded.withColumn("_class", join_key)
        encoded = lookup_join(encoded, lookup.withColumnRenamed(ids, name), ["_class"])
    return encoded.select(*rows.columns, *LEVEL_COLUMNS)


def _id_at(level: int, classes: Sequence[Row]) -> Column:
    """Look up the id of ``category`` at one level in a map built from (level, segment, id) rows."""
    id_by_segment = {
        segment: encoded_id
        for level_no, segment, encoded_id in classes
        if level_no == level and segment
    }
    lookup_map = map_from_arrays(
        lit(list(id_by_segment)).cast("array<string>"),
        lit(list(id_by_segment.values())).cast("array<int>"),
    )
    return try_element_at(lookup_map, class_at(col("category"), level))


def encode_by_category(
    rows: DataFrame, categories: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Apply ``encode_categories`` to the distinct ``categories``, then join once to ``rows``.

    The ids are broadcast if ``compute_once`` found ``categories`` small enough to keep in memory.
    """
    lookup = encode_categories(
        coalesce_if_in_memory(categories).select("category"), vocabulary
    )
    lookup = broadcast(lookup) if categories.isLocal() else lookup
    return lookup_join(rows, lookup, ["category"]).select(*rows.columns, *LEVEL_COLUMNS)


def mark_unencodable(encoded: DataFrame) -> DataFrame:
    """Add ``missing_level``, the first level without an id, and null out all ids in those rows."""
    encoded_depth = count_leading_true(col(name).isNotNull() for name in LEVEL_COLUMNS)
    is_encoded = col("missing_level").isNull()
    return encoded.withColumn(
        "missing_level", when(encoded_depth < DEPTH, encoded_depth + 1)
    ).withColumns({name: when(is_encoded, col(name)) for name in LEVEL_COLUMNS})


def with_multi_hot(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add each category's five ``label_ids`` and their ``multi_hot`` vector over all labels."""
    vocabulary = compute_once(vocabulary)
    return (
        encode_categories(rows, vocabulary, ids="label_id")
        .select(*rows.columns, array(*LEVEL_COLUMNS).alias("label_ids"))
        .withColumn("multi_hot", multi_hot(col("label_ids"), vocabulary.count()))
    )


def with_one_hot(samples: DataFrame, level_sizes: Sequence[int]) -> DataFrame:
    """Add ``one_hot``: a target vector per level for the class ids ``level_1`` to ``level_5``."""
    vectors = level_array(
        lambda level: one_hot(col(f"level_{level}"), level_sizes[level - 1])
    )
    return samples.withColumn("one_hot", vectors)


def diff_vocabulary(categories: DataFrame, saved: DataFrame) -> DataFrame:
    """Compare the current ``category_counts`` with a saved vocabulary, class by class."""
    current_classes = with_class_ids(class_counts(categories), "cat")
    old_id = col("old_class_id")
    new_id = col("new_class_id")
    change_kind = (
        when(old_id.isNull(), "added")
        .when(new_id.isNull(), "removed")
        .when(old_id != new_id, "moved")
        .otherwise("kept")
    )
    return (
        with_class_ids(saved)
        .withColumnRenamed("class_id", "old_class_id")
        .join(
            current_classes.withColumnRenamed("class_id", "new_class_id"),
            CLASS_KEY,
            "full",
        )
        .select(
            *CLASS_KEY, old_id, new_id, change_kind.alias("change_kind"), "record_count"
        )
        .fillna(0, subset="record_count")
    )


def class_support(samples: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count samples per class and split. ``untrained`` flags classes only in evaluation splits."""
    split_by_column = {
        "train_rows": TRAIN,
        "validation_rows": VALIDATION,
        "unseen_rows": UNSEEN,
    }
    split = col("split_name")
    counts = (
        samples.groupBy(*LEVEL_COLUMNS)
        .agg(
            *[
                count_if(split == name).alias(column)
                for column, name in split_by_column.items()
            ]
        )
        .select(
            explode_levels(
                "level_no", lambda level: {"class_id": col(f"level_{level}")}
            ),
            *split_by_column,
        )
        .groupBy("level_no", "class_id")
        .agg(*[F.sum(name).alias(name) for name in split_by_column])
    )
    has_eval_samples = col("validation_rows") + col("unseen_rows") > 0
    return (
        with_class_ids(vocabulary)
        .join(counts, ["level_no", "class_id"], "left")
        .select("level_no", "class_id", "cat", *split_by_column)
        .fillna(0, subset=list(split_by_column))
        .withColumn("untrained", (col("train_rows") == 0) & has_eval_samples)
    )

"""Mix sources to target weights by Pareto order sampling.

Based on Rosén, "On sampling with probability proportional to size" (1997). Uses only DataFrame and
SQL functions. No source is collected into a single task, and no text is shuffled as long as the
sources table is small enough to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfmark.bounded import broadcast_if_small, compute_once
from shelfmark.functions.randomness import random_bits, uniform
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ranking import add_row_numbers
from shelfmark.workspace import materialize

Weighting = Callable[[DataFrame], DataFrame]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    num_words = regexp_count(text.cast("string"), lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0))


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(
            sources, "place", [asc_nulls_last("source")], start=0
        )
        weight = get(
            lit(list(map(float, weights))), (col("place") % len(weights)).cast("int")
        )
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


class ParetoMix:
    """Resample ``(doc_id, text, source)`` documents so that each source meets its target size.

    ``weighting`` adds a ``weight`` column to a table of ``source`` and ``source_size``. A budget of
    ``share`` times the corpus size is allocated to sources by weight. Each source is capped at
    ``max_copies`` times its own size, and the excess is redistributed to the others by weight.

    If a source's target is 2.4 times its size, every document is included at least twice. The
    remaining 0.4 is a fixed-size sample without replacement. A document's inclusion probability
    ``p`` is proportional to ``priority(size)``; the default slightly favours long documents. With
    ``u`` uniform, documents are ranked by ``(u / (1 - u)) / (p / (1 - p))`` and selected in
    ascending order. The sample is measured in units of ``size`` (word count by default), so each
    source is within half a document of its target. With a ``size`` of 1 this is standard sampling
    of a fixed number of documents.

    ``u`` is a hash of the seed, id and text, so results are deterministic regardless of
    partitioning. The same hash breaks ties, and duplicate rows are included or excluded together.
    Null texts have size 0, use no budget and get the guaranteed copies. A null source is treated
    as its own source, null ids are allowed, and other columns do not affect sampling. Empty input
    produces empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        weighting: Weighting,
        *,
        share: float = 1.0,
        max_copies: int = 3,
        size: Column | None = None,
        priority: Callable[[Column], Column] = sqrt,
        seed: int = 42,
    ):
        size = word_count(col("text")) if size is None else coalesce(size, lit(0))
        self._documents = documents
        self._priority = priority
        self._unit = [
            # Structs with null fields compare equal in joins, making this join key null-safe.
            struct(col("source").cast("string").alias("source")).alias("stratum"),
            size.cast("bigint").alias("size"),
            random_bits(seed, "pareto mix", col("doc_id"), col("text")).alias("ticket"),
        ]
        self._units = materialize(documents.select("doc_id", *self._unit))
        sources = self._units.groupBy("stratum.source").agg(
            F.sum("size").alias("source_size"),
            F.sum(priority(col("size")) * col("size")).alias("priority_mass"),
        )
        quotas = _compute_quotas(
            _compute_targets(weighting(compute_once(sources)), share, max_copies)
        )
        self._sources = self._with_last_ranks(broadcast_if_small(quotas))

    def sources(self) -> DataFrame:
        """Return ``source_size``, ``weight``, ``target`` and ``certain_copies`` per ``source``."""
        columns = [
            "stratum.source",
            "source_size",
            "weight",
            "target",
            "certain_copies",
        ]
        return self._sources.select(*columns)

    def decisions(self) -> DataFrame:
        """Return each input row's size, source target, inclusion probability and sampled amount."""
        return self._with_copies(self._units).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("copies") * col("size")).alias("taken"),
            "stratum.source",
            "copies",
            self._chance().alias("chance"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, unchanged, once per selected copy."""
        packed = self._documents.select(struct("*").alias("row"), *self._unit)
        exploded_copies = explode(array_repeat(lit(0), col("copies")))
        return self._with_copies(packed).select("row", exploded_copies).select("row.*")

    def _chance(self) -> Column:
        probability = coalesce(
            self._priority(col("size")) * col("chance_scale"), lit(0.0)
        )
        return least(probability, lit(1.0))

    def _rank(self) -> Column:
        u = uniform(col("ticket"))
        probability = self._chance()
        odds_ratio = try_divide(u * (1 - probability), (1 - u) * probability)
        return struct(
            coalesce(odds_ratio, lit(float("inf"))).alias("odds_ratio"), "ticket"
        )

    def _with_last_ranks(self, quotas: DataFrame) -> DataFrame:
        """Add the rank of the last document in each source's sample."""
        ranked = (
            lookup_join(self._units, quotas, ["stratum"], "inner")
            .filter(col("sample_size") > 0)
            .groupBy("stratum", "sample_size", self._rank().alias("rank"))
            .agg(F.sum("size").alias("size"))
        )
        ranked = add_row_numbers(
            ranked,
            "place",
            ["rank"],
            within=["stratum"],
            running_totals={"so_far": "size"},
        )
        cutoff_ranks = (
            ranked.filter(col("so_far") - col("size") / 2 <= col("sample_size"))
            .groupBy("stratum")
            .agg(F.max("rank").alias("last_rank"))
        )
        return broadcast_if_small(quotas.join(cutoff_ranks, "stratum", "left"))

    def _with_copies(self, units: DataFrame) -> DataFrame:
        is_sampled = (self._rank() <= col("last_rank")).eqNullSafe(True)
        copies = col("certain_copies") + is_sampled.cast("int")
        return lookup_join(units, self._sources, ["stratum"]).withColumn(
            "copies", copies
        )


def _compute_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target``: each source's weight times a common scale factor, limited to its cap.

    Sources reach their caps in order of size-to-weight ratio. Each source gives a candidate scale
    by assuming that exactly the sources before it are capped. No candidate exceeds the true scale
    and one equals it, so the maximum is used.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    ordered = compute_once(
        add_row_numbers(
            sources.withColumn("weight", weight),
            "place",
            [try_divide("source_size", "weight").desc_nulls_first(), "source"],
            running_totals={
                "size_from_here": "source_size",
                "weight_from_here": "weight",
            },
        )
    )
    total_size = ordered.agg(F.sum("source_size")).first()[0] or 0
    remaining_budget = share * total_size - max_copies * (
        total_size - col("size_from_here")
    )
    scale = (
        ordered.agg(F.max(try_divide(remaining_budget, "weight_from_here"))).first()[0]
        or 0.0
    )
    cap = (col("source_size") * max_copies).cast("double")
    return ordered.withColumn("target", least(col("weight") * scale, cap))


def _compute_quotas(targets: DataFrame) -> DataFrame:
    """Split each target into full copies of the source and a remainder to sample."""
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    sample_size = col("target") - floor(rate) * col("source_size")
    return targets.select(
        struct("source").alias("stratum"),
        "source_size",
        "weight",
        "target",
        floor(rate).cast("int").alias("certain_copies"),
        sample_size.alias("sample_size"),
        try_divide(sample_size, "priority_mass").alias("chance_scale"),
    )

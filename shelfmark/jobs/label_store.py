"""An incrementally updated table of trusted labels."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from shelfmark.operators.trusted import (
    LABEL_KEY,
    TEXT_KEY,
    is_pending_review,
    extract_columns,
    count_open_reviews,
    aggregate_receipts,
    with_open_reviews,
)
from shelfmark.sources import schemas
from shelfmark.sources.keyed_table import KeyedTable
from shelfmark.workspace import materialize, run_concurrently, scratch_scope

_REVIEW_SCHEMA = (
    "mapping_group_id bigint, verified_ocr_value_id bigint, open_reviews bigint"
)


class TrustedLabelStore:
    """Maintain trusted labels over all ingested sightings and reviews without storing raw rows.

    Only two small aggregates are needed: the raw receipt total per label and the open review count
    per text. The review log is append-only, so a deleted machine label is never restored and its
    total can be discarded.
    """

    def __init__(self, spark: SparkSession, path: str):
        label_schema = f"{schemas.VERIFIED_EXTRACT}, receipts bigint"
        self._labels = KeyedTable(
            spark, f"{path}/labels", label_schema, LABEL_KEY, TEXT_KEY
        )
        self._reviews = KeyedTable(
            spark, f"{path}/open_reviews", _REVIEW_SCHEMA, TEXT_KEY
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the latest verified extract, or its snapshot after increment ``as_of``."""
        return self._labels.read(as_of).drop("receipts")

    @scratch_scope()
    def apply(
        self, increment_no: int, sightings: DataFrame, reviews: DataFrame
    ) -> bool:
        """Merge the next increment (numbered from 0). Return False if it was already applied.

        Only texts referenced by the increment are merged and written. Labels are committed last,
        so readers see the previous version until the new one is complete. To recover from an
        interruption, retry the same increment.
        """
        previous = self._labels.latest_version()
        if increment_no <= previous:
            return False
        if increment_no > previous + 1:
            raise ValueError(
                f"increment {previous + 1} must be applied before {increment_no}"
            )

        def merge_reviews() -> None:
            incoming = count_open_reviews(reviews)
            stored = self._reviews.read(previous, matching=incoming.select(*TEXT_KEY))
            self._reviews.commit(
                _merge_totals(stored, incoming, "open_reviews"), version=increment_no
            )

        totals = aggregate_receipts(sightings)
        affected_keys = None
        if previous < 0:
            merge_reviews()
        else:
            keys = sightings.select(*TEXT_KEY).union(
                count_open_reviews(reviews).select(*TEXT_KEY)
            )
            _, affected_keys = run_concurrently(
                sightings.sparkSession,
                merge_reviews,
                partial(materialize, keys.distinct()),
            )
            totals = _merge_totals(
                self._labels.read(previous, matching=affected_keys), totals, "receipts"
            )

        labels = with_open_reviews(
            totals, self._reviews.read(increment_no, matching=affected_keys)
        )
        return self._labels.commit(
            labels.withColumns(extract_columns()),
            deleted=is_pending_review(),
            version=increment_no,
        )

    def changes(self, increment_no: int) -> DataFrame:
        """Return every label present before or after an increment, with its ``change_kind``."""
        version = col("version")
        value_columns = list(extract_columns())
        written = self._labels.changes(increment_no).select(
            *LABEL_KEY, *value_columns, when(col("is_deleted"), "gone").otherwise("new")
        )
        versions = (
            self.read(increment_no - 1).withColumn("version", lit("old")).union(written)
        )

        def value_at(name: str, tag: str) -> Column:
            return F.max(when(version == tag, col(name)))

        def has_version(tag: str) -> Column:
            return bool_or(version == tag)

        def value_after(name: str) -> Column:
            return when(has_version("new"), value_at(name, "new")).when(
                ~has_version("gone"), value_at(name, "old")
            )

        def is_unchanged(name: str) -> Column:
            return value_after(name).eqNullSafe(value_at(name, "old"))

        change_kind = (
            when(~has_version("old"), when(has_version("new"), "inserted"))
            .when(has_version("gone"), "deleted")
            .when(
                is_unchanged("ocr_value_id") & is_unchanged("sum_receipts"), "unchanged"
            )
            .otherwise("updated")
        )
        return (
            versions.groupBy(*LABEL_KEY)
            .agg(
                *[value_after(name).alias(name) for name in value_columns],
                value_at("sum_receipts", "old").alias("old_sum_receipts"),
                change_kind.alias("change_kind"),
            )
            .filter(col("change_kind").isNotNull())
        )


def _merge_totals(stored: DataFrame, incoming: DataFrame, sum_column: str) -> DataFrame:
    """Sum ``sum_column`` across both DataFrames, grouped by the other columns of ``incoming``."""
    key_columns = [name for name in incoming.columns if name != sum_column]
    combined = stored.select(*incoming.columns).union(incoming)
    return combined.groupBy(*key_columns).agg(F.sum(sum_column).alias(sum_column))

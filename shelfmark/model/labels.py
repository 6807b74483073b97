"""Label vocabulary for the classes that a model can predict."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from shelfmark.bounded import collect_bounded
from shelfmark.conventions import DEPTH, LEVELS
from shelfmark.functions.codes import join_classes

# Head size is quadratic in the number of classes. Numeric codes produce at most 505 classes.
MAX_CLASSES = 5_000


@dataclass(frozen=True)
class LabelSet:
    """A label vocabulary: per-level ``classes`` by class id, and ``label_ids`` in that order."""

    classes: tuple[tuple[str, ...], ...]
    label_ids: tuple[int, ...]

    @classmethod
    def from_table(cls, vocabulary: DataFrame) -> "LabelSet":
        """Collect and validate a DataFrame of ``level_no``, ``cat`` and ``label_id``."""
        selected = vocabulary.select("level_no", "cat", "label_id")
        table = collect_bounded(selected, MAX_CLASSES, "the label vocabulary")
        sorted_table = table.sort_by(
            [("level_no", "ascending"), ("label_id", "ascending")]
        )
        level_nos, cats, label_ids = (
            column.to_pylist() for column in sorted_table.columns
        )
        if set(level_nos) != set(LEVELS):
            raise ValueError(
                f"the label vocabulary must have exactly the levels 1 to {DEPTH}"
            )
        if len(set(label_ids)) < len(cats) or len(set(zip(level_nos, cats))) < len(
            cats
        ):
            raise ValueError("the label vocabulary has an id or a class twice")
        classes = tuple(
            tuple(cat for level_no, cat in zip(level_nos, cats) if level_no == level)
            for level in LEVELS
        )
        return cls(classes, tuple(label_ids))

    @property
    def level_sizes(self) -> tuple[int, ...]:
        """The number of classes at each level."""
        return tuple(len(classes) for classes in self.classes)

    def to_arrow(self) -> pa.Table:
        """Return the vocabulary as an Arrow table with the schema ``from_table`` expects."""
        level_nos = [
            level for level, classes in zip(LEVELS, self.classes) for _ in classes
        ]
        return pa.table(
            {
                "level_no": pa.array(level_nos, pa.int32()),
                "cat": [cat for classes in self.classes for cat in classes],
                "label_id": pa.array(self.label_ids, pa.int64()),
            }
        )

    def decode(self, class_ids: Column | Sequence[Column]) -> Column:
        """Decode per-level class ids into a category code, truncated before the first UNKNOWN."""
        return join_classes(
            [
                lit(list(classes))[class_ids[index]]
                for index, classes in enumerate(self.classes)
            ]
        )

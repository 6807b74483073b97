"""Detect overlap between documents and benchmark items using winnowing fingerprints.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(2003). The minimum of every ``w`` consecutive word ``k``-gram hashes becomes a fingerprint. Texts
that share ``w + k - 1`` consecutive words also share a fingerprint, so a join on fingerprints finds
every such span. Each match is then extended word by word and discarded if it is too short.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    unhex,
)

from shelfmark.bounded import measure
from shelfmark.llm.arrays import (
    list_array,
    lengths_to_offsets,
    slices_by_budget,
    concat_ranges,
)
from shelfmark.llm.columns import unique_column_name
from shelfmark.llm.sharing import broadcast_factory
from shelfmark.llm.words import Words, byte_class, ngram_hashes, map_texts, text_chunks
from shelfmark.operators.joins import lookup_join
from shelfmark.workspace import materialize

WINDOW_WORDS = 13
_LETTERS = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_HITS_PER_BATCH = 2**19
_SPANS_SCHEMA = "array<struct<start:bigint,end:bigint,item_id:string>>"
_OVERLAP_SCHEMA = f"struct<n_words:bigint,spans:{_SPANS_SCHEMA}>"


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    inverse_threshold: int = 20,
) -> DataFrame:
    """Annotate each document's ``text`` overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window`` consecutive words of an item, or the whole item if shorter. Adds:

    - ``n_words`` and ``spans``: the word count and matched ``(start, end, item_id)`` word ranges;
    - ``n_hit`` and ``item_ids``: the matched word count and distinct item ids, sorted as strings;
    - ``contaminated``: whether at least ``1 / inverse_threshold`` of the words are matched.

    Texts are never truncated. Texts that are null or have no words never match, on either side.
    Each input row, including duplicates, yields one output row, and existing columns with these
    names are overwritten. Items are deduplicated; an item with a null id still matches but is
    omitted from ``item_ids``. Either DataFrame may be empty.

    A benchmark that passes the broadcast size check is joined map-side during the document scan.
    A larger one falls back to a shuffle join, with the same result.
    """
    items = measure(
        benchmark.select(
            col("item_id").cast("string"), col("text").cast("string")
        ).distinct()
    )
    overlap_col = unique_column_name(documents, "overlap")
    join_fn = _broadcast_join if items.is_small else _shuffle_join
    joined = join_fn(documents, items.table, window, overlap_col)

    n_words = col(overlap_col)["n_words"]
    spans = col(overlap_col)["spans"]
    is_contaminated = (col("n_hit") > 0) & (
        col("n_hit") * inverse_threshold >= col("n_words")
    )
    new_columns = {
        "n_words": n_words,
        "spans": sort_array(spans),
        "n_hit": _count_covered_words(sort_array(spans)),
        "item_ids": sort_array(array_distinct(array_compact(spans["item_id"]))),
    }
    return (
        joined.withColumns(new_columns)
        .withColumn("contaminated", is_contaminated)
        .drop(overlap_col)
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    inverse_threshold: int = 20,
) -> DataFrame:
    """Drop rows that ``benchmark_overlap`` flags as contaminated, keeping the input columns."""
    packed = documents.select("text", struct("*").alias("row"))
    flagged = benchmark_overlap(packed, benchmark, window, inverse_threshold)
    return flagged.filter(~col("contaminated")).select("row.*")


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        new_words = max_end - greatest(acc["reach"], span["start"])
        return struct((acc["words"] + new_words).alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("bigint")
    return aggregate(spans, struct(zero.alias("words"), zero.alias("reach")), add_span)[
        "words"
    ]


@dataclass(frozen=True)
class HashedTexts:
    """Concatenated word hashes for a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedTexts":
        hashes, counts = [], []
        for chunk in text_chunks(texts):
            words = Words.of(pc.ascii_lower(chunk), _LETTERS)
            hashes.append(words.hashes())
            counts.append(words.counts)
        return cls(np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts)))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def winnow(self, threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """Return fingerprints and positions, at least one per ``threshold``-word span of a text.

        Ties within a window resolve to the leftmost hash.
        """
        gram_size = _gram_size(threshold)
        ngrams = ngram_hashes(self.hashes, gram_size)
        window_size = threshold - gram_size + 1
        n_windows = max(len(ngrams) - window_size + 1, 0)
        min_hashes = ngrams[:n_windows].copy()
        min_offsets = np.zeros(n_windows, np.int16)
        for offset in range(1, window_size):
            candidates = ngrams[offset : offset + n_windows]
            np.maximum(
                min_offsets,
                (candidates < min_hashes) * np.int16(offset),
                out=min_offsets,
            )
            np.minimum(min_hashes, candidates, out=min_hashes)
        window_starts = concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - threshold + 1, 0)
        )
        positions = window_starts + min_offsets[window_starts]
        positions = positions[np.diff(positions, prepend=-1) > 0]
        return ngrams[positions] + np.uint64(threshold), positions


def _gram_size(threshold: int) -> int:
    return threshold // 2 + 1


def _guarantee_thresholds(word_counts: np.ndarray, window: int) -> np.ndarray:
    """Return per-item thresholds. Short items round down to a power of two to limit passes."""
    rounded = 2 ** np.floor(np.log2(np.maximum(word_counts, 1))).astype(np.int64)
    return np.where(word_counts >= window, window, rounded * (word_counts > 0))


class FingerprintIndex:
    """A sorted index of benchmark item fingerprints for matching against documents."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        self._item_ids = item_ids.cast(pa.string())
        self._items = HashedTexts.of(texts)
        self._needed = np.minimum(np.diff(self._items.offsets), window)
        self._tables = {}
        for threshold, fingerprints, positions in _item_fingerprints(
            self._items, window
        ):
            order = np.argsort(fingerprints)
            self._tables[threshold] = fingerprints[order], positions[order]

    def overlap(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_words`` and the ``spans`` that match indexed items."""
        documents = HashedTexts.of(texts)
        spans = np.empty((3, 0), np.int64)
        for doc_pos, item_pos in self._hits(documents):
            extended = self._extend(documents, doc_pos, item_pos)
            spans = _merge_spans(np.hstack([spans, extended]), len(documents.hashes))
        item_idx, start, end = spans[:, np.argsort(spans[1], kind="stable")]
        doc_idx = documents.text_at(start)
        offset = documents.offsets[doc_idx]
        fields = [
            pa.array(start - offset),
            pa.array(end - offset),
            self._item_ids.take(item_idx),
        ]
        spans_per_doc = list_array(
            np.bincount(doc_idx, minlength=len(texts)),
            pa.StructArray.from_arrays(fields, ["start", "end", "item_id"]),
        )
        n_words = pa.array(np.diff(documents.offsets))
        return pa.StructArray.from_arrays(
            [n_words, spans_per_doc], ["n_words", "spans"]
        )

    def _hits(self, documents: HashedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield document and item positions of matching fingerprints in bounded batches."""
        for threshold, (item_fingerprints, item_positions) in self._tables.items():
            fingerprints, positions = documents.winnow(threshold)
            starts = np.searchsorted(item_fingerprints, fingerprints)
            is_hit = item_fingerprints.take(starts, mode="clip") == fingerprints
            starts = starts[is_hit]
            positions = positions[is_hit]
            counts = (
                np.searchsorted(item_fingerprints, fingerprints[is_hit], "right")
                - starts
            )
            for batch in slices_by_budget(counts, _HITS_PER_BATCH):
                item_hits = item_positions[concat_ranges(starts[batch], counts[batch])]
                yield np.repeat(positions[batch], counts[batch]), item_hits

    def _extend(
        self, documents: HashedTexts, doc_pos: np.ndarray, item_pos: np.ndarray
    ) -> np.ndarray:
        """Extend matches and return item, start and end arrays for those covering a full window.

        Extension is capped at one window per direction, since other matches cover the rest.
        """
        doc_idx = documents.text_at(doc_pos)
        item_idx = self._items.text_at(item_pos)
        min_length = self._needed[item_idx]

        def count_matching_words(
            start: int, direction: int, *bounds: np.ndarray
        ) -> np.ndarray:
            limit = np.minimum.reduce([min_length, *bounds])
            count = np.zeros(len(item_idx), np.int64)
            active = np.flatnonzero(limit > 0)
            while len(active):
                offset = start + direction * count[active]
                doc_hashes = documents.hashes[doc_pos[active] + offset]
                active = active[
                    doc_hashes == self._items.hashes[item_pos[active] + offset]
                ]
                count[active] += 1
                active = active[count[active] < limit[active]]
            return count

        doc_starts = documents.offsets
        item_starts = self._items.offsets
        backward = count_matching_words(
            -1, -1, doc_pos - doc_starts[doc_idx], item_pos - item_starts[item_idx]
        )
        forward = count_matching_words(
            0,
            1,
            doc_starts[doc_idx + 1] - doc_pos,
            item_starts[item_idx + 1] - item_pos,
        )
        spans = np.stack([item_idx, doc_pos - backward, doc_pos + forward])
        return spans[:, backward + forward >= min_length]


def _item_fingerprints(
    items: HashedTexts, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each guarantee threshold with the fingerprints and positions of the items using it."""
    thresholds = _guarantee_thresholds(np.diff(items.offsets), window)
    for threshold in np.unique(thresholds[thresholds > 0]).tolist():
        fingerprints, positions = items.winnow(threshold)
        uses_threshold = thresholds[items.text_at(positions)] == threshold
        yield threshold, fingerprints[uses_threshold], positions[uses_threshold]


def _merge_spans(spans: np.ndarray, total_words: int) -> np.ndarray:
    """Merge overlapping spans for each item."""
    if not spans.size:
        return spans
    item_idx, start, end = spans[:, np.lexsort(spans[1::-1])]
    item_offset = item_idx * (total_words + 1)
    max_end = np.maximum.accumulate(end + item_offset)
    run_starts = np.flatnonzero(np.r_[True, (start + item_offset)[1:] >= max_end[:-1]])
    return np.stack(
        [item_idx[run_starts], start[run_starts], np.maximum.reduceat(end, run_starts)]
    )


def _broadcast_join(
    documents: DataFrame, items: DataFrame, window: int, name: str
) -> DataFrame:
    columns = [column.combine_chunks() for column in items.toArrow().columns]
    get_index = broadcast_factory(
        documents.sparkSession, lambda: FingerprintIndex(*columns, window)
    )
    overlap = map_texts(
        lambda texts: get_index().overlap(texts), col("text"), _OVERLAP_SCHEMA
    )
    return documents.withColumn(name, overlap)


def _shuffle_join(
    documents: DataFrame, items: DataFrame, window: int, name: str
) -> DataFrame:
    """Shuffle join on fingerprints, then compare full texts only for the candidate pairs."""

    def compute_thresholds(texts: pa.Array) -> pa.Array:
        return pa.array(
            _guarantee_thresholds(np.diff(HashedTexts.of(texts).offsets), window)
        )

    threshold_rows = (
        items.select(map_texts(compute_thresholds, col("text"), "bigint"))
        .distinct()
        .collect()
    )
    thresholds = [threshold for (threshold,) in threshold_rows if threshold]

    def explode_fingerprints(is_benchmark: bool) -> Column:
        def winnow(texts: pa.Array) -> pa.Array:
            hashed = HashedTexts.of(texts)
            if is_benchmark:
                results = [entry[1:] for entry in _item_fingerprints(hashed, window)]
            else:
                results = [hashed.winnow(threshold) for threshold in thresholds]
            empty = np.empty(0, np.uint64), np.empty(0, np.int64)
            fingerprints, positions = map(np.concatenate, zip(empty, *results))
            counts = np.bincount(hashed.text_at(positions), minlength=len(texts))
            return list_array(
                counts, fingerprints[np.argsort(positions)].view(np.int64)
            )

        fingerprints = array_distinct(map_texts(winnow, col("text"), "array<bigint>"))
        return explode(fingerprints).alias("fingerprint")

    def find_spans(
        texts: pa.Array, item_ids: pa.Array, item_texts: pa.Array
    ) -> pa.Array:
        rows = [slice(row, row + 1) for row in range(len(texts))]
        indexes = (
            FingerprintIndex(item_ids[row], item_texts[row], window) for row in rows
        )
        return pa.concat_arrays(
            [
                index.overlap(texts[row]).field("spans")
                for index, row in zip(indexes, rows)
            ]
        )

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(Words.of(pc.ascii_lower(texts), _LETTERS).counts)

    content_hash = unhex(sha2(col("text").cast("string"), 256)).alias("content")
    unique_texts = documents.select(content_hash, "text").dropDuplicates(["content"])
    items = materialize(items.withColumn("item_no", monotonically_increasing_id()))
    pairs = (
        unique_texts.select("content", explode_fingerprints(is_benchmark=False))
        .join(
            items.select("item_no", explode_fingerprints(is_benchmark=True)),
            "fingerprint",
        )
        .select("content", "item_no")
        .distinct()
    )
    pairs = lookup_join(
        pairs, items.withColumnRenamed("text", "item_text"), ["item_no"], "inner"
    )
    pairs = lookup_join(pairs, unique_texts, ["content"], "inner")
    spans = arrow_udf(find_spans, _SPANS_SCHEMA)("text", "item_id", "item_text").alias(
        "spans"
    )
    spans_by_text = pairs.select("content", spans).groupBy("content")
    spans_by_text = spans_by_text.agg(flatten(collect_list("spans")).alias("spans"))

    n_words = map_texts(count_words, col("text"), "bigint").alias("n_words")
    with_counts = documents.select(struct("*").alias("row"), content_hash, n_words)
    overlap = struct(
        "n_words", coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans")
    )
    return lookup_join(with_counts, spans_by_text, ["content"]).select(
        "row.*", overlap.alias(name)
    )

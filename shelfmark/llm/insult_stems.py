"""Learn insulting words from labelled texts, for languages and slang that no word list covers.

A pattern is a whole word, or a stem followed by ``*``, which matches one or more characters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmark.llm.arrays import lengths_to_offsets, concat_ranges

MAX_PATTERNS = 256
STEM_LENGTHS = range(3, 13)
_CANDIDATES_PER_LENGTH = 500
_MIN_TOXIC_TEXTS = 3
_MIN_GAIN = 1.5
_FALSE_POSITIVE_COST = 1.0


def learn_patterns(
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    text_ids: np.ndarray,
    weights: np.ndarray,
    is_toxic: np.ndarray,
    base_scores: np.ndarray,
) -> list[str]:
    """Greedily select the patterns that cover the most toxic texts with the fewest false positives.

    ``word_ids``, ``text_ids`` and ``weights`` are parallel arrays giving the score each vocabulary
    word would add to each text containing it. A score of 1 is enough to classify a text as toxic.
    ``base_scores`` holds each text's existing score. The gain from a text is capped at its residual,
    so ordinary words in toxic texts yield no gain once the insults in them are covered.
    """
    order = np.argsort(word_ids, kind="stable")
    text_ids = text_ids[order]
    weights = weights[order]
    offsets = lengths_to_offsets(np.bincount(word_ids, minlength=len(vocabulary)))
    residuals = np.where(is_toxic, np.maximum(1 - base_scores, 0), 0)
    posting_gains = np.where(
        is_toxic[text_ids],
        np.minimum(weights, residuals[text_ids]),
        -_false_positive_cost(weights),
    )
    word_gains = np.bincount(word_ids[order], posting_gains, len(vocabulary))

    candidates = {}
    for pattern, words in _top_candidate_patterns(vocabulary, word_gains):
        postings = concat_ranges(offsets[words], offsets[words + 1] - offsets[words])
        texts, inverse = np.unique(text_ids[postings], return_inverse=True)
        scores, toxic = np.bincount(inverse, weights[postings]), is_toxic[texts]
        if np.count_nonzero(toxic) >= _MIN_TOXIC_TEXTS:
            candidates[pattern] = (
                texts[toxic],
                scores[toxic],
                _false_positive_cost(scores[~toxic]).sum(),
            )

    def marginal_gain(pattern: str) -> float:
        texts, scores, cost = candidates[pattern]
        return np.minimum(scores, residuals[texts]).sum() - cost

    selected = []
    while len(selected) < MAX_PATTERNS:
        gains = {
            pattern: gain
            for pattern in candidates
            if (gain := marginal_gain(pattern)) >= _MIN_GAIN
        }
        if not gains:
            break
        selected.append(
            max(gains, key=lambda pattern: (gains[pattern], len(pattern), pattern))
        )
        texts, scores, _ = candidates[selected[-1]]
        residuals[texts] = np.maximum(residuals[texts] - scores, 0)
        candidates = {
            other: candidates[other]
            for other in gains
            if not _patterns_overlap(other, selected[-1])
        }
    return selected


def _false_positive_cost(scores: np.ndarray) -> np.ndarray:
    return _FALSE_POSITIVE_COST * np.minimum(scores, 1)


def _patterns_overlap(left: str, right: str) -> bool:
    def covers(stem: str, pattern: str) -> bool:
        return (
            stem.endswith("*")
            and pattern.startswith(stem[:-1])
            and len(pattern) >= len(stem)
        )

    return left == right or covers(left, right) or covers(right, left)


def _top_candidate_patterns(
    vocabulary: pa.Array, word_gains: np.ndarray
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield the highest-gain whole words and stems of each length, with their matching word ids."""
    sorted_ids = pc.sort_indices(vocabulary).to_numpy().astype(np.int64)
    words = vocabulary.take(sorted_ids)
    lengths = pc.utf8_length(words).to_numpy()
    for length in [0, *STEM_LENGTHS]:
        eligible = np.flatnonzero(lengths > length)
        if not len(eligible):
            return
        keys = (
            pc.utf8_slice_codeunits(words.take(eligible), 0, length)
            if length
            else words
        )
        runs = pc.run_end_encode(keys)
        bounds = np.r_[0, runs.run_ends.to_numpy()]
        pattern_gains = np.add.reduceat(word_gains[sorted_ids[eligible]], bounds[:-1])
        for run in np.argsort(-pattern_gains, kind="stable")[:_CANDIDATES_PER_LENGTH]:
            if pattern_gains[run] >= _MIN_GAIN:
                pattern = runs.values[run].as_py() + ("*" if length else "")
                yield pattern, sorted_ids[eligible[bounds[run] : bounds[run + 1]]]

"""NumPy implementation of the network, applied to one Arrow batch at a time on executors."""

from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Number of token embeddings gathered per block, sized to fit in the CPU cache.
_POOLING_TOKENS = 4096


class Network(NamedTuple):
    """One linear head per level, each taking the features and all earlier levels' logits.

    ``heads`` has one column per class, ordered by level and class id. Its rows hold the feature
    weights, then the logit weights, then the bias.

    If the embedding matrix ``vectors`` is set, inputs are lists of token ids and features are their
    mean-pooled embeddings. Otherwise, inputs are used directly as feature vectors.
    """

    level_sizes: tuple[int, ...]
    heads: np.ndarray
    vectors: np.ndarray | None = None

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.heads) - sum(self.level_sizes) - 1

    @property
    def levels(self) -> list[slice]:
        """The slice of class columns for each level."""
        return [
            slice(*bounds)
            for bounds in pairwise(accumulate(self.level_sizes, initial=0))
        ]

    def features(self, inputs: pa.ListArray) -> np.ndarray:
        """Return the feature matrix, with one row per input."""
        if self.vectors is not None:
            return mean_vectors(self.vectors, inputs)
        return as_matrix(inputs, self.width)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Compute the concatenated logits of all levels for each feature row."""
        logits = features @ self.heads[: self.width] + self.heads[-1]
        logit_weights = self.heads[self.width : -1]
        for level in self.levels[1:]:
            logits[:, level] += (
                logits[:, : level.start] @ logit_weights[: level.start, level]
            )
        return logits

    def predictions(self, logits: np.ndarray) -> np.ndarray:
        """Return the argmax class id for each level, breaking ties by lowest id."""
        class_ids = [logits[:, level].argmax(axis=1) for level in self.levels]
        return np.column_stack(class_ids).astype(np.int32)

    def log_probabilities(self, logits: np.ndarray) -> np.ndarray:
        """Compute the log-softmax within each level."""
        starts = [level.start for level in self.levels]
        max_logits = np.maximum.reduceat(logits, starts, axis=1)
        shifted = logits - np.repeat(max_logits, self.level_sizes, axis=1)
        exp_sums = np.add.reduceat(np.exp(shifted), starts, axis=1)
        return shifted - np.repeat(np.log(exp_sums), self.level_sizes, axis=1)

    def target_cells(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the target classes in a logits matrix."""
        return np.arange(len(targets))[:, None], targets + [
            level.start for level in self.levels
        ]

    def affine(self) -> np.ndarray:
        """Collapse the heads into one affine map to logits: a row per feature, then the bias."""
        bias = self.logits(np.zeros((1, self.width)))
        return np.vstack([self.logits(np.eye(self.width)) - bias, bias])

    def with_affine(self, affine: np.ndarray) -> "Network":
        """Return a network with the minimum-norm head weights that reproduce ``affine``.

        Each head therefore reuses the information about its classes in the earlier levels' logits.
        """
        heads = np.zeros_like(self.heads)
        for level in self.levels:
            earlier = affine[:, : level.start]
            weights = np.linalg.solve(
                np.eye(len(affine)) + earlier @ earlier.T, affine[:, level]
            )
            heads[: self.width, level], heads[-1, level] = weights[:-1], weights[-1]
            heads[self.width : self.width + level.start, level] = earlier.T @ weights
        return self._replace(heads=heads)


def zero_heads(level_sizes: tuple[int, ...], n_features: int) -> np.ndarray:
    """Return zero-initialized head weights."""
    n_classes = sum(level_sizes)
    return np.zeros((n_features + n_classes + 1, n_classes))


def mean_vectors(embeddings: np.ndarray, tokens: pa.ListArray) -> np.ndarray:
    """Mean-pool the embeddings of each non-empty list of token ids, in double precision.

    Lists are batched by length and each is summed in token order, so its result does not depend on
    the other rows in the batch.
    """
    counts = tokens.value_lengths().to_numpy()
    token_ids = tokens.flatten().to_numpy()
    starts = counts.cumsum() - counts
    sums = np.empty((len(tokens), embeddings.shape[1]))
    for count in np.unique(counts):
        row_idx = np.flatnonzero(counts == count)
        for block in np.array_split(
            row_idx, 1 + len(row_idx) * int(count) // _POOLING_TOKENS
        ):
            ids_by_position = token_ids[starts[block] + np.arange(count)[:, None]]
            sums[block] = embeddings.take(ids_by_position, axis=0).sum(
                axis=0, dtype=np.float64
            )
    return sums / counts[:, None]


def as_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to a matrix with one row per list."""
    if lists.null_count or (lists.value_lengths().to_numpy() != width).any():
        raise ValueError(f"every list must have {width} values")
    return lists.flatten().to_numpy().reshape(len(lists), width)


def as_lists(array: np.ndarray) -> pa.ListArray:
    """Convert an array of two or more dimensions to nested Arrow lists, one entry per row."""
    lists = pa.array(array.ravel())
    for size in reversed(array.shape[1:]):
        lists = pa.ListArray.from_arrays(
            np.arange(0, len(lists) + 1, size, dtype=np.int32), lists
        )
    return lists

"""Score text quality with weighted k-nearest neighbours (k-NN) in a latent semantic space.

Latent semantic analysis is from Deerwester et al., "Indexing by latent semantic analysis" (1990).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmark.llm.arrays import mix64, lengths_to_offsets
from shelfmark.llm.labelled import Examples
from shelfmark.llm.sharing import broadcast_factory
from shelfmark.llm.words import Words, byte_class, map_texts, text_chunks

WORD_TERMS = 1_024
SHAPE_TERMS = 1_024
_TERMS = WORD_TERMS + SHAPE_TERMS
_PRODUCTS_PER_BLOCK = 2**20
_POWER_ITERATIONS = 4

# Byte classes: 0 = symbol, 1 = letter in any script, 2 = digit, 3 = sentence punctuation.
_CHAR_CLASS = (
    1 * byte_class(rb"[A-Za-z\x80-\xFF]")
    + 2 * byte_class(rb"[0-9]")
    + 3 * byte_class(rb"[.,;:!?]")
).astype(np.uint64)
# Word length buckets in bytes: up to 3, 4-7, 8-19, and 20 or more.
_LENGTH_CLASS = np.searchsorted([3, 7, 19], np.arange(21)).astype(np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """A weighted k-NN model over labelled examples embedded as unit vectors in a latent space."""

    term_weights: np.ndarray
    topics: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    @classmethod
    def fit(
        cls,
        examples: Examples,
        dimensions: int = 32,
        neighbours: int = 15,
        sharpness: float = 8.0,
    ) -> "QualityModel":
        """Fit the model with a truncated SVD of the examples' TF-IDF matrix.

        Each neighbour is weighted by its cosine similarity raised to the power ``sharpness``.
        """
        matrix = np.empty((len(examples.texts), _TERMS), np.float32)
        row = 0
        for texts in text_chunks(examples.texts):
            matrix[row : row + len(texts)] = term_frequencies(texts)
            row += len(texts)
        doc_freqs = np.count_nonzero(matrix, axis=0)
        term_weights = (1 + np.log((1 + len(matrix)) / (1 + doc_freqs))).astype(
            np.float32
        )
        _apply_tfidf(matrix, term_weights)
        topics = _right_singular_vectors(matrix, dimensions)
        labels = examples.labels.astype(np.float64)
        return cls(
            term_weights, topics, _unit(matrix @ topics), labels, neighbours, sharpness
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit vector for each text, or a zero vector if the text has no words."""
        matrix = term_frequencies(texts).astype(np.float64)
        _apply_tfidf(matrix, self.term_weights)
        return _unit(matrix @ self.topics)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted fraction of each text's nearest neighbours that are labelled 1."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        embeddings = self.embed(texts)
        scores = np.full(len(texts), self.labels.mean())
        kth = max(len(self.labels) - self.neighbours, 0)
        block_size = max(1, _PRODUCTS_PER_BLOCK // len(self.labels))
        for start in range(0, len(texts), block_size):
            cosines = embeddings[start : start + block_size] @ self.vectors.T
            # The tolerance keeps identical examples tied despite floating-point rounding.
            cutoff = np.maximum(
                np.partition(cosines, kth, axis=1)[:, kth] - 1e-12, 1e-6
            )
            text_idx, example_idx = np.nonzero(cosines >= cutoff[:, None])
            weights = cosines[text_idx, example_idx] ** self.sharpness
            total = np.bincount(text_idx, weights, len(cosines))
            positive = np.bincount(
                text_idx, weights * self.labels[example_idx], len(cosines)
            )
            np.divide(
                positive, total, out=scores[start : start + block_size], where=total > 0
            )
        return np.round(scores, 9)


def score_quality(
    documents: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add ``column``, a 0-1 score of how closely the full ``text`` resembles examples labelled 1.

    The model is broadcast; its size is bounded by the limit on training examples. Exact cosine
    similarities between every text and every example are computed in blocks, without a shuffle.

    All examples tied with the k-th neighbour are included. Texts that are null, have no words or
    resemble no example get the mean label. With no examples, every score is 0.5. Rows are scored
    independently, so duplicates get the same score. An existing ``column`` is overwritten, and
    empty input produces empty output.
    """
    get_model = broadcast_factory(documents.sparkSession, lambda: model)
    score = map_texts(
        lambda texts: pa.array(get_model().score(texts)), col("text"), "double"
    )
    return documents.withColumn(column, score)


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square roots of hashed term counts, with one row per text.

    Terms are words, which capture the topic, and word-shape bigrams, which distinguish prose from
    lists, markup and repetition in any language. A shape encodes the class of a word's first and
    last byte, its length bucket, and whether it repeats the previous word.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    first_words = lengths_to_offsets(words.counts)[:-1][words.counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_words] = 0
        return shifted

    shapes = (
        _CHAR_CLASS[words.data[words.starts]]
        | _CHAR_CLASS[words.data[words.ends - 1]] << 2
        | _LENGTH_CLASS.take(words.ends - words.starts, mode="clip") << 4
        | (hashes == lag(hashes)).astype(np.uint64) << 6
    ) + 1
    word_terms = hashes % WORD_TERMS
    shape_terms = WORD_TERMS + mix64(shapes << 8 | lag(shapes)) % SHAPE_TERMS
    row_starts = words.text_numbers() * _TERMS
    flat_indices = (
        row_starts + np.stack([word_terms, shape_terms]).view(np.int64)
    ).ravel()
    counts = np.bincount(flat_indices, minlength=len(texts) * _TERMS).reshape(
        len(texts), _TERMS
    )
    return np.sqrt(counts, dtype=np.float32)


def _apply_tfidf(matrix: np.ndarray, term_weights: np.ndarray) -> None:
    """Apply TF-IDF in place, L2-normalising words and shapes separately to weight them equally."""
    matrix *= term_weights
    for features in (matrix[:, :WORD_TERMS], matrix[:, WORD_TERMS:]):
        features /= np.maximum(
            np.sqrt(np.einsum("ij,ij->i", features, features)), 1e-12
        )[:, None]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _right_singular_vectors(matrix: np.ndarray, rank: int) -> np.ndarray:
    """Return the top ``rank`` right singular vectors as columns.

    Uses the randomised SVD of Halko, Martinsson and Tropp.
    """
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * rank), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:rank].T

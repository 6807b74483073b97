"""A five-level hierarchical classifier with batch inference on DataFrames."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col

from shelfmark.conventions import SEED
from shelfmark.model.encoders import collect_piece_vectors, broadcast_weights
from shelfmark.model.labels import LabelSet
from shelfmark.model.network import Network, as_lists, zero_heads
from shelfmark.model.tokenizers import HashedNgrams, WordPieces

NGRAM_WIDTH = 48


@dataclass(frozen=True, eq=False)
class Classifier:
    """A network and its labels. Takes text if a tokenizer is set, otherwise feature vectors."""

    labels: LabelSet
    network: Network
    tokenizer: HashedNgrams | WordPieces | None = None

    @classmethod
    def on_features(cls, labels: LabelSet, n_features: int) -> "Classifier":
        """Create a classifier with untrained heads over ``n_features`` precomputed features."""
        return cls(
            labels,
            Network(labels.level_sizes, zero_heads(labels.level_sizes, n_features)),
        )

    @classmethod
    def on_ngrams(
        cls,
        labels: LabelSet,
        ngrams: HashedNgrams = HashedNgrams(),
        dim: int = NGRAM_WIDTH,
    ) -> "Classifier":
        """Create an untrained text classifier with ``dim``-dimensional n-gram embeddings.

        Embeddings are initialized to zero. Class weights use a random initialization that is as
        close to orthogonal as ``dim`` allows.
        """
        n_classes = sum(labels.level_sizes)
        heads = zero_heads(labels.level_sizes, dim)
        random_matrix = np.random.default_rng(SEED).standard_normal((dim, n_classes))
        u, _, vt = np.linalg.svd(random_matrix, full_matrices=False)
        heads[:dim] = u @ vt
        embeddings = np.zeros((ngrams.buckets, dim), dtype=np.float32)
        return cls(labels, Network(labels.level_sizes, heads, embeddings), ngrams)

    @classmethod
    def on_word_pieces(cls, labels: LabelSet, word_pieces: DataFrame) -> "Classifier":
        """Create a classifier with untrained heads over a pretrained word-piece encoder."""
        embeddings = collect_piece_vectors(word_pieces)
        heads = zero_heads(labels.level_sizes, embeddings.shape[1])
        network = Network(labels.level_sizes, heads, embeddings)
        return cls(labels, network, WordPieces.from_table(word_pieces))

    def inputs(self, input_col: Column) -> Column:
        """Return network inputs: token ids if a tokenizer is set, otherwise the column as is."""
        return self.tokenizer.tokens(input_col) if self.tokenizer else input_col

    def features(self, input_col: Column) -> Column:
        """Compute the feature vector passed to the heads."""
        level_sizes = self.network.level_sizes
        weights = self._shared_weights

        @arrow_udf("array<double>")
        def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            network = Network(level_sizes, *weights.value)
            for inputs in batches:
                yield as_lists(network.features(inputs).astype(np.float64, copy=False))

        return extract_features(self.inputs(input_col))

    def predict(self, input_col: Column) -> Column:
        """Predict the five class ids, taking the argmax at each level independently."""
        level_sizes = self.network.level_sizes
        weights = self._shared_weights

        @arrow_udf("array<int>")
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            network = Network(level_sizes, *weights.value)
            for inputs in batches:
                yield as_lists(
                    network.predictions(network.logits(network.features(inputs)))
                )

        return predict_batches(self.inputs(input_col))

    def classify(self, df: DataFrame, input_col: str = "ocr") -> DataFrame:
        """Add the ``predicted`` class ids and the decoded ``predicted_code``."""
        predictions = df.withColumn("predicted", self.predict(col(input_col)))
        return predictions.withColumn(
            "predicted_code", self.labels.decode(col("predicted"))
        )

    def score(self, df: DataFrame, input_col: str = "ocr") -> DataFrame:
        """Add per-level ``logits`` and the ``predicted`` class ids without a shuffle."""
        level_sizes = self.network.level_sizes
        weights = self._shared_weights

        @arrow_udf("struct<logits: array<double>, predicted: array<int>>")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            network = Network(level_sizes, *weights.value)
            for inputs in batches:
                logits = network.logits(network.features(inputs))
                columns = [as_lists(logits), as_lists(network.predictions(logits))]
                yield pa.StructArray.from_arrays(columns, ["logits", "predicted"])

        logits_by_level = [
            F.slice("_scores.logits", level.start + 1, level.stop - level.start)
            for level in self.network.levels
        ]
        return df.withColumn(
            "_scores", score_batches(self.inputs(col(input_col)))
        ).select(
            *df.columns, array(*logits_by_level).alias("logits"), "_scores.predicted"
        )

    @cached_property
    def _shared_weights(self) -> Broadcast:
        return broadcast_weights(self.network.heads, self.network.vectors)

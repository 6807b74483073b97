"""Save and load classifiers as a directory of small Parquet tables and a manifest."""

import json
from dataclasses import asdict, replace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfmark.bounded import collect_bounded
from shelfmark.model.classifier import Classifier
from shelfmark.model.labels import MAX_CLASSES, LabelSet
from shelfmark.model.network import as_lists, as_matrix
from shelfmark.model.tokenizers import HashedNgrams, WordPieces
from shelfmark.sources.files import CorruptFileError, exists, read_text, write_file
from shelfmark.sources.tables import read_table, table_path

MANIFEST = "model.json"


def save_model(
    spark: SparkSession,
    model: Classifier,
    model_dir: str,
    notes: dict[str, Any] | None = None,
) -> None:
    """Save a model and its vocabulary. The manifest is populated last, as the commit marker."""
    write_file(spark, f"{model_dir}/{MANIFEST}")
    network = model.network
    tokenizer = model.tokenizer
    tables = {
        "saved_labels": model.labels.to_arrow(),
        "head_weights": _heads_to_table(model),
    }
    manifest: dict[str, Any] = {"width": network.width, "notes": notes or {}}
    if isinstance(tokenizer, HashedNgrams):
        nonzero_buckets = np.flatnonzero(network.vectors.any(axis=1))
        vectors = as_lists(network.vectors[nonzero_buckets])
        tables["ngram_vectors"] = pa.table(
            {"bucket": nonzero_buckets, "vector": vectors}
        )
        manifest["ngrams"] = asdict(tokenizer)
    elif isinstance(tokenizer, WordPieces):
        columns = [
            list(tokenizer.piece_ids),
            list(tokenizer.pieces),
            as_lists(network.vectors),
        ]
        tables["word_pieces"] = pa.table(columns, ["piece_id", "piece", "piece_vector"])
        manifest["sequence_length"] = tokenizer.length
    for name, table in tables.items():
        write_small_table(spark, table, table_path(model_dir, name))
    write_file(spark, f"{model_dir}/{MANIFEST}", json.dumps(manifest, indent=2))


def read_manifest(spark: SparkSession, model_dir: str) -> dict[str, Any] | None:
    """Return a saved model's manifest, or ``None`` if the model is missing or partially written."""
    path = f"{model_dir}/{MANIFEST}"
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_text(spark, path))
    except (CorruptFileError, json.JSONDecodeError):
        return None


def load_model(spark: SparkSession, model_dir: str) -> Classifier:
    """Load a self-contained model, validating that its heads, vocabulary and encoder match.

    A directory without a manifest is read as an externally exported checkpoint, with the
    tables ``saved_labels``, ``word_pieces`` and ``head_weights``.
    """
    manifest = read_manifest(spark, model_dir)
    if manifest is None and exists(spark, f"{model_dir}/{MANIFEST}"):
        raise ValueError(f"the model in {model_dir} was only partly written")

    labels = LabelSet.from_table(read_table(spark, model_dir, "saved_labels"))
    if manifest is None or "sequence_length" in manifest:
        model = Classifier.on_word_pieces(
            labels, read_table(spark, model_dir, "word_pieces")
        )
        if manifest is not None:
            tokenizer = replace(model.tokenizer, length=manifest["sequence_length"])
            model = replace(model, tokenizer=tokenizer)
    elif "ngrams" in manifest:
        model = Classifier.on_ngrams(
            labels, HashedNgrams(**manifest["ngrams"]), manifest["width"]
        )
    else:
        model = Classifier.on_features(labels, manifest["width"])

    network = model.network._replace(
        heads=_heads_from_table(model, read_table(spark, model_dir, "head_weights"))
    )
    if isinstance(model.tokenizer, HashedNgrams):
        ngram_df = read_table(spark, model_dir, "ngram_vectors")
        ngram_table = collect_bounded(
            ngram_df, model.tokenizer.buckets, "the n-gram table"
        )
        vectors = as_matrix(ngram_table["vector"].combine_chunks(), network.width)
        network.vectors[ngram_table["bucket"].to_numpy()] = vectors
    return replace(model, network=network)


def write_small_table(spark: SparkSession, table: pa.Table, path: str) -> None:
    """Write an in-memory table as a single Parquet file, without running a Spark job."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, use_dictionary=False)
    write_file(spark, path, buffer.getvalue().to_pybytes())


def _heads_to_table(model: Classifier) -> pa.Table:
    """Return one row per class with its bias and its weights for features and earlier logits."""
    network = model.network
    weights = [
        network.heads[: network.width + level.start, column]
        for level in network.levels
        for column in range(level.start, level.stop)
    ]
    return pa.table(
        {
            "label_id": list(model.labels.label_ids),
            "bias": network.heads[-1],
            "weights": weights,
        }
    )


def _heads_from_table(model: Classifier, head_weights_df: DataFrame) -> np.ndarray:
    """Rebuild the head weight matrix in the shape of ``model``. Inverse of ``_heads_to_table``."""
    network = model.network
    label_ids = model.labels.label_ids
    rows = collect_bounded(
        head_weights_df, MAX_CLASSES, "the table of heads"
    ).to_pylist()
    if sorted(row["label_id"] for row in rows) != sorted(label_ids):
        raise ValueError(
            "the heads do not fit the vocabulary: they are for other label ids"
        )
    rows_by_label = {row["label_id"]: row for row in rows}

    heads = np.zeros_like(network.heads)
    for level in network.levels:
        input_dim = network.width + level.start
        for column in range(level.start, level.stop):
            row = rows_by_label[label_ids[column]]
            if len(row["weights"]) != input_dim:
                raise ValueError(
                    f"the heads do not fit the vocabulary and the encoder: label {row['label_id']} "
                    f"has {len(row['weights'])} weights instead of {input_dim}"
                )
            heads[:input_dim, column], heads[-1, column] = row["weights"], row["bias"]
    if not np.isfinite(heads).all():
        raise ValueError("the heads hold values that are not finite")
    return heads

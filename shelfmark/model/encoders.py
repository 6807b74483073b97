"""Run a frozen text encoder over a DataFrame."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from shelfmark.bounded import collect_bounded
from shelfmark.model.network import as_lists, as_matrix, mean_vectors
from shelfmark.model.tokenizers import MAX_PIECES, WordPieces

MAX_BROADCAST_WEIGHT_BYTES = 2**30

# Maps token ids and attention masks (one row per text) to pooled and per-token embeddings.
Encoder = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]


def broadcast_weights(*matrices: np.ndarray | None) -> Broadcast:
    """Broadcast weight matrices after checking their size, which depends only on the model."""
    size = sum(matrix.nbytes for matrix in matrices if matrix is not None)
    if size > MAX_BROADCAST_WEIGHT_BYTES:
        raise ValueError(f"{size:,} bytes of weights are too many to broadcast")
    return SparkSession.active().sparkContext.broadcast(matrices)


def collect_piece_vectors(word_pieces: DataFrame) -> np.ndarray:
    """Collect ``piece_vector`` into an embedding matrix ordered by ``piece_id``."""
    selected = word_pieces.select("piece_id", "piece_vector")
    table = collect_bounded(selected, MAX_PIECES, "the word-piece table").sort_by(
        "piece_id"
    )
    embeddings = table["piece_vector"].combine_chunks()
    return as_matrix(embeddings, len(embeddings[0]))


def encode_texts(
    df: DataFrame, word_pieces: DataFrame, text_col: str = "ocr"
) -> DataFrame:
    """Add ``token_count`` and ``text_vector``, the mean of a text's word-piece embeddings."""
    weights = broadcast_weights(collect_piece_vectors(word_pieces))

    @arrow_udf("struct<token_count: int, text_vector: array<double>>")
    def mean_pool(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (embeddings,) = weights.value
        for tokens in batches:
            columns = [
                tokens.value_lengths(),
                as_lists(mean_vectors(embeddings, tokens)),
            ]
            yield pa.StructArray.from_arrays(columns, ["token_count", "text_vector"])

    encoded = mean_pool(WordPieces.from_table(word_pieces).tokens(col(text_col)))
    return df.withColumn("_encoded", encoded).select(*df.columns, "_encoded.*")


def encode_pretrained(
    df: DataFrame,
    tokenizer: WordPieces,
    load_encoder: Callable[[], Encoder],
    *,
    text_col: str = "ocr",
    batch_size: int = 32,
    with_summary: bool = False,
) -> DataFrame:
    """Add ``pooled`` and ``token_states`` using the supplied encoder, loaded once per task.

    Encoding makes rows about 1,000 times larger, so output is emitted in small batches. For
    consumers that want to skip the token embeddings, ``with_summary`` also adds their L2 norms
    (``token_norms``) and the ``token_count`` excluding padding.
    """
    input_cols = df.columns
    seq_length = tokenizer.length
    summary_ddl = ", token_norms array<double>, token_count int" if with_summary else ""
    added_schema = StructType.fromDDL(
        f"pooled array<float>, token_states array<array<float>>{summary_ddl}"
    )
    output_cols = input_cols + added_schema.names

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder()
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                chunk = batch.slice(start, batch_size)
                mask = as_matrix(chunk["attention_mask"], seq_length)
                outputs = encoder(as_matrix(chunk["input_ids"], seq_length), mask)
                pooled, states = (np.asarray(output, np.float32) for output in outputs)
                columns = [
                    *chunk.select(input_cols).columns,
                    as_lists(pooled),
                    as_lists(states),
                ]
                if with_summary:
                    norms = np.sqrt(
                        np.einsum("ijk,ijk->ij", states, states, dtype=np.float64)
                    )
                    columns += [as_lists(norms), mask.sum(axis=1, dtype=np.int32)]
                yield pa.record_batch(columns, output_cols)

    output_schema = StructType(df.schema.fields + added_schema.fields)
    return tokenizer.tokenize(df, text_col).mapInArrow(encode, output_schema)


def onnx_encoder(spark: SparkSession, model_bytes: bytes) -> Callable[[], Encoder]:
    """Broadcast a self-contained ONNX text encoder and return a loader for ``encode_pretrained``.

    The model takes ``input_ids`` and optionally ``attention_mask`` and ``token_type_ids``. Its
    first 2-D output is used as the pooled embedding and its first 3-D output as token embeddings.
    """
    if len(model_bytes) > MAX_BROADCAST_WEIGHT_BYTES:
        raise ValueError(
            f"a model of {len(model_bytes):,} bytes is too large to broadcast"
        )
    broadcast_model = spark.sparkContext.broadcast(model_bytes)
    n_threads = int(spark.conf.get("spark.task.cpus", "1"))

    def load() -> Encoder:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = n_threads
        providers = onnxruntime.get_available_providers()
        session = onnxruntime.InferenceSession(
            broadcast_model.value, options, providers
        )
        input_names = [model_input.name for model_input in session.get_inputs()]

        def run(ids: np.ndarray, mask: np.ndarray) -> Sequence[np.ndarray]:
            feed = {
                "input_ids": ids,
                "attention_mask": mask,
                "token_type_ids": np.zeros_like(ids),
            }
            outputs = session.run(
                None, {name: feed[name].astype(np.int64) for name in input_names}
            )
            outputs_by_ndim = {output.ndim: output for output in reversed(outputs)}
            return outputs_by_ndim[2], outputs_by_ndim[3]

        return run

    return load

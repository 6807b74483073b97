"""Hashed n-gram and WordPiece tokenizers that map text to embedding indices."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    least,
    lit,
    regexp_replace,
)

from shelfmark.bounded import collect_bounded
from shelfmark.conventions import SEQUENCE_LENGTH
from shelfmark.functions.text import hashed_ngrams, lower_case
from shelfmark.functions.vectors import pad
from shelfmark.model.network import as_lists
from shelfmark.sources.files import read_text

MAX_PIECES = 500_000
MAX_WORD_LENGTH = 100

# WordPiece special tokens: padding, unknown word, start and end of sequence.
PAD = "[PAD]"
UNK = "[UNK]"
CLS = "[CLS]"
SEP = "[SEP]"

# Control and format characters and the replacement character, except those that separate words.
_CONTROL_CHARS = r"[\p{Cc}\p{Cf}\x{FFFD}&&[^\t\n\r]]"

# Characters treated as separate words: punctuation, ASCII symbols and the CJK ideograph blocks.
_STANDALONE_CHARS = r"[\p{P}$+<=>^`|~\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}]"


@dataclass(frozen=True)
class HashedNgrams:
    """A vocabulary-free tokenizer that hashes words and character n-grams into ``buckets``."""

    buckets: int = 2**15
    size: int = 3

    def tokens(self, text: Column) -> Column:
        """Return the text's distinct bucket indices, without truncation."""
        return hashed_ngrams(text, self.buckets, self.size)


@dataclass(frozen=True)
class WordPieces:
    """An uncased WordPiece tokenizer for sequences of up to ``length`` tokens."""

    pieces: tuple[str, ...]
    piece_ids: tuple[int, ...]
    length: int = SEQUENCE_LENGTH

    def __post_init__(self) -> None:
        if len(self.pieces) > MAX_PIECES:
            raise ValueError(f"there are more than {MAX_PIECES:,} word pieces")
        missing = sorted({PAD, UNK, CLS, SEP} - set(self.pieces))
        if missing:
            raise ValueError(f"the word pieces lack {', '.join(missing)}")

    @classmethod
    def from_table(
        cls, word_pieces_df: DataFrame, length: int = SEQUENCE_LENGTH
    ) -> "WordPieces":
        """Load the vocabulary from a table of ``piece_id`` and ``piece``, ordered by id."""
        vocab_df = word_pieces_df.select("piece", "piece_id")
        table = collect_bounded(vocab_df, MAX_PIECES, "the word-piece table").sort_by(
            "piece_id"
        )
        return cls(*(tuple(column.to_pylist()) for column in table.columns), length)

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, length: int = SEQUENCE_LENGTH
    ) -> "WordPieces":
        """Read a standard vocabulary file: one piece per line, with 0-based ids."""
        pieces = (
            read_text(spark, path).replace("\r\n", "\n").removesuffix("\n").split("\n")
        )
        return cls(tuple(pieces), tuple(range(len(pieces))), length)

    def tokens(self, text: Column) -> Column:
        """Return the encoder's input tokens as indices into ``pieces``, without padding."""
        broadcast_pieces = self._shared_pieces
        length = self.length

        @arrow_udf("array<int>")
        def encode_unpadded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for tokens, counts in map(
                _make_sequence_encoder(broadcast_pieces.value, length), batches
            ):
                mask = np.arange(length) < counts[:, None] + 2
                yield pa.ListArray.from_arrays(
                    np.r_[0, mask.sum(axis=1).cumsum()], tokens[mask]
                )

        return encode_unpadded(_clean_and_lowercase(text))

    def tokenize(self, df: DataFrame, text_col: str = "ocr") -> DataFrame:
        """Add padded ``input_ids``, an ``attention_mask`` and the untruncated ``piece_count``."""
        broadcast_pieces = self._shared_pieces
        piece_ids = np.array(self.piece_ids)
        length = self.length

        @arrow_udf("struct<input_ids: array<bigint>, piece_count: int>")
        def encode_padded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for tokens, counts in map(
                _make_sequence_encoder(broadcast_pieces.value, length), batches
            ):
                columns = [as_lists(piece_ids[tokens]), pa.array(counts, pa.int32())]
                yield pa.StructArray.from_arrays(columns, ["input_ids", "piece_count"])

        unpadded_length = least(col("_tokens.piece_count") + 2, lit(length))
        mask = pad(array_repeat(lit(1), unpadded_length), length, lit(0))
        return df.withColumn(
            "_tokens", encode_padded(_clean_and_lowercase(col(text_col)))
        ).select(
            *df.columns,
            "_tokens.input_ids",
            mask.alias("attention_mask"),
            "_tokens.piece_count",
        )

    @cached_property
    def _shared_pieces(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(self.pieces)


def _clean_and_lowercase(text: Column) -> Column:
    return lower_case(regexp_replace(coalesce(text, lit("")), _CONTROL_CHARS, ""))


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Strip accents and split into words. Uses Arrow because Spark lacks NFD normalization."""
    unaccented = pc.replace_substring_regex(
        pc.utf8_normalize(texts, "NFD"), r"\p{Mn}+", ""
    )
    return pc.utf8_split_whitespace(
        pc.replace_substring_regex(unaccented, _STANDALONE_CHARS, r" \0 ")
    )


def _make_sequence_encoder(
    pieces: tuple[str, ...], length: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps texts to padded token indices and untruncated piece counts."""
    from tokenizers.models import WordPiece

    vocab = {piece: index for index, piece in enumerate(pieces)}
    tokenizer = WordPiece(
        vocab, unk_token=UNK, max_input_chars_per_word=MAX_WORD_LENGTH
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _split_words(texts)
        dict_encoded = words.flatten().dictionary_encode()
        unique_words = dict_encoded.dictionary.tolist()
        unique_word_tokens = [
            [token.id for token in tokenizer.tokenize(word)] for word in unique_words
        ]
        word_tokens = pa.array(unique_word_tokens, pa.list_(pa.int32())).take(
            dict_encoded.indices
        )
        text_offsets = word_tokens.offsets.to_numpy()[words.offsets.to_numpy()]
        counts = np.diff(text_offsets)

        truncated_counts = np.minimum(counts, length - 2)
        rows, positions = np.nonzero(np.arange(length) < truncated_counts[:, None])
        tokens = np.full((len(texts), length), vocab[PAD], dtype=np.int32)
        tokens[:, 0] = vocab[CLS]
        tokens[rows, positions + 1] = word_tokens.values.to_numpy()[
            text_offsets[rows] + positions
        ]
        tokens[np.arange(len(texts)), truncated_counts + 1] = vocab[SEP]
        return tokens, counts

    return encode

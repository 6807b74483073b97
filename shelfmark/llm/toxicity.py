"""Score toxicity by matching clauses against a weighted finite-state grammar."""

import re
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfmark.llm.abuse_grammar import ATTACKS, SYMBOLS, WORD_CLASSES, clause_grammar
from shelfmark.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from shelfmark.llm.columns import unique_column_name
from shelfmark.llm.insult_stems import learn_patterns
from shelfmark.llm.labelled import Examples
from shelfmark.llm.sharing import broadcast_factory
from shelfmark.llm.transducers import ArcTable
from shelfmark.llm.words import Words, byte_class, map_texts, text_chunks

_LETTERS = byte_class(rb"[a-z0-9'\x80-\xFF]")
_PUNCTUATION = byte_class(rb'[.!?,;"\n]')
# Maps typographic punctuation to its ASCII equivalent.
_PUNCTUATION_REPLACEMENTS = {
    "[‘’]": "'",
    "[“”„«»]": '"',
    "[…。]": ".",
    "[–—¡¿\u00a0]": " ",
}
_OTHER, _INSULT, _STOP = map(SYMBOLS.index, ["other", "insult", "stop"])
_CLAUSES_SCHEMA = "array<struct<kind:string,weight:double,clause:string>>"
_CLAUSE_CONTEXT = 8
# Logistic regression coefficients: intercept, log attack weight and log text length.
# With these defaults, one insult aimed at the reader makes a short text toxic, while an
# untargeted insult does not.
_DEFAULT_CALIBRATION = (-3.0, 3.5, -0.3)
_RIDGE_PENALTY = 0.1


class _Tokens(NamedTuple):
    """Dictionary-encoded lowercase words and punctuation for a batch of texts."""

    vocabulary: pa.Array
    numbers: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        texts = pc.utf8_lower(texts)
        if pc.any(
            pc.match_substring_regex(texts, "|".join(_PUNCTUATION_REPLACEMENTS))
        ).as_py():
            for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
                texts = pc.replace_substring_regex(texts, pattern, replacement)
        words = Words.of(texts, _LETTERS, _PUNCTUATION)
        encoded = words.strings().dictionary_encode()
        vocabulary = pc.ascii_trim(encoded.dictionary, "'")
        return cls(vocabulary, encoded.indices.to_numpy(), words.counts)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(lengths_to_offsets(self.counts), positions, "right") - 1


class _AttackMatches(NamedTuple):
    """Parallel arrays of each match's last token position, sentence start, kind and weight."""

    position: np.ndarray
    sentence_start: np.ndarray
    kind: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A clause grammar, insult patterns that extend its English lexicon, and a calibration.

    A text's score is a logistic function of its total clause weight and its length.
    The default ``ToxicityModel()`` works on English without labelled data.
    """

    insult_patterns: tuple[str, ...] = ()
    calibration: tuple[float, ...] = _DEFAULT_CALIBRATION
    grammar: ArcTable = field(default_factory=clause_grammar, repr=False, compare=False)

    @classmethod
    def fit(cls, examples: Examples) -> "ToxicityModel":
        """Learn insults missing from the lexicon, then fit the calibration. Label 1 is toxic.

        Returns the default model unless the examples contain both classes.
        """
        model = cls()
        if len(np.unique(examples.labels)) < 2:
            return model
        chunks = [_Tokens.of(texts) for texts in text_chunks(examples.texts)]
        token_counts = np.concatenate([tokens.counts for tokens in chunks])

        def sum_weights(scorer: ToxicityModel) -> np.ndarray:
            return np.concatenate(
                [_totals(tokens, scorer._attacks(tokens)) for tokens in chunks]
            )

        # Longer texts need more insults to account for a toxic label.
        required_insults = np.maximum(2, np.sqrt(token_counts) / 3).astype(np.float32)
        vocabulary, word_ids, text_ids, term_counts = _build_postings(chunks)
        is_unlisted = (model._word_classes(vocabulary) == _OTHER)[word_ids]
        patterns = learn_patterns(
            vocabulary,
            word_ids[is_unlisted],
            text_ids[is_unlisted],
            (term_counts / required_insults[text_ids])[is_unlisted],
            examples.labels == 1,
            sum_weights(model) / required_insults,
        )
        model = replace(model, insult_patterns=tuple(patterns))
        calibration = _fit_logistic(
            _features(sum_weights(model), token_counts), examples.labels
        )
        return replace(model, calibration=calibration)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the toxicity ``score`` and matched ``clauses`` for each text."""
        tokens = _Tokens.of(texts)
        attacks = self._attacks(tokens)
        scores = _sigmoid(
            _features(_totals(tokens, attacks), tokens.counts) @ self.calibration
        )

        clause_starts = np.maximum(
            attacks.sentence_start, attacks.position - _CLAUSE_CONTEXT
        )
        lengths = attacks.position + 1 - clause_starts
        words = tokens.vocabulary.take(
            tokens.numbers[concat_ranges(clause_starts, lengths)]
        )
        clause_texts = pc.binary_join(list_array(lengths, words), " ")
        clauses = pa.StructArray.from_arrays(
            [pa.array(ATTACKS).take(attacks.kind), attacks.weight, clause_texts],
            ["kind", "weight", "clause"],
        )
        match_counts = np.bincount(
            tokens.text_at(attacks.position), minlength=len(texts)
        )
        scores = np.round(np.where(match_counts > 0, scores, 0.0), 9)
        return pa.StructArray.from_arrays(
            [scores, list_array(match_counts, clauses)], ["score", "clauses"]
        )

    def _word_classes(self, vocabulary: pa.Array) -> np.ndarray:
        """Map each vocabulary word to its input symbol in the grammar."""
        lexicon = {
            word: name for name, words in WORD_CLASSES.items() for word in words.split()
        }
        lexicon["\n"] = "stop"
        classes = np.array([*map(SYMBOLS.index, lexicon.values()), _OTHER], np.int8)
        lexicon_indices = pc.index_in(vocabulary, pa.array(list(lexicon))).fill_null(
            len(lexicon)
        )
        symbols = classes[lexicon_indices.to_numpy()]
        if self.insult_patterns:
            regex = "|".join(
                re.escape(glob).replace(r"\*", ".+") for glob in self.insult_patterns
            )
            matches = pc.match_substring_regex(vocabulary, f"^(?:{regex})$")
            symbols[matches.to_numpy(zero_copy_only=False) & (symbols == _OTHER)] = (
                _INSULT
            )
        return symbols

    def _attacks(self, tokens: _Tokens) -> _AttackMatches:
        """Find attacks, running the grammar only on sentences with a symbol that can emit one."""
        symbols = self._word_classes(tokens.vocabulary)[tokens.numbers]
        bounds = np.union1d(
            lengths_to_offsets(tokens.counts), np.flatnonzero(symbols == _STOP) + 1
        )
        triggers = np.flatnonzero((self.grammar.written >= 0).any(axis=0)[symbols])
        sentence_ids = np.unique(np.searchsorted(bounds, triggers, "right") - 1)
        starts = bounds[sentence_ids]
        lengths = np.diff(bounds)[sentence_ids]
        positions = concat_ranges(starts, lengths)
        kinds, weights = self.grammar.run(symbols[positions], lengths)
        matched = kinds >= 0
        starts = np.repeat(starts, lengths)
        return _AttackMatches(
            positions[matched], starts[matched], kinds[matched], weights[matched]
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the matched ``clauses`` for the full ``text``.

    Each clause is a ``(kind, weight, clause)`` struct with the words leading up to the attack.
    Null and empty texts, and texts with no matches, score 0. Rows are scored independently, so
    duplicates get the same score and no shuffle is needed. Existing ``score`` and ``clauses``
    columns are overwritten. Empty input returns an empty DataFrame.
    """
    temp_col = unique_column_name(documents, "verdict")
    output_columns = {name: col(temp_col)[name] for name in ("score", "clauses")}
    scored_df = documents.withColumn(temp_col, _toxicity_column(documents, model))
    return scored_df.withColumns(output_columns).drop(temp_col)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return documents.filter(_toxicity_column(documents, model)["score"] < threshold)


def _toxicity_column(documents: DataFrame, model: ToxicityModel) -> Column:
    get_model = broadcast_factory(documents.sparkSession, lambda: model)
    return_type = f"struct<score:double,clauses:{_CLAUSES_SCHEMA}>"
    return map_texts(lambda texts: get_model().judge(texts), col("text"), return_type)


def _totals(tokens: _Tokens, attacks: _AttackMatches) -> np.ndarray:
    return np.bincount(
        tokens.text_at(attacks.position), attacks.weight, len(tokens.counts)
    )


def _build_postings(
    chunks: list[_Tokens],
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the merged vocabulary and the postings as word id, text id and term count arrays."""
    merged = pa.concat_arrays(
        [tokens.vocabulary for tokens in chunks]
    ).dictionary_encode()
    merged_ids = merged.indices.to_numpy()
    vocab_size = max(len(merged.dictionary), 1)
    postings, word_offset, text_offset = [], 0, 0
    for tokens in chunks:
        text_ids = text_offset + np.repeat(np.arange(len(tokens.counts)), tokens.counts)
        keys = text_ids * vocab_size + merged_ids[word_offset + tokens.numbers]
        keys, counts = np.unique(keys, return_counts=True)
        postings.append(
            np.stack([keys % vocab_size, keys // vocab_size, counts]).astype(np.int32)
        )
        word_offset += len(tokens.vocabulary)
        text_offset += len(tokens.counts)
    word_ids, text_ids, counts = np.hstack(postings)
    return merged.dictionary, word_ids, text_ids, counts.astype(np.float32)


def _features(weights: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(token_counts)), np.log1p(weights), np.log1p(token_counts)]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a ridge logistic regression, using a fixed Hessian bound so updates cannot diverge."""
    prior = np.array(_DEFAULT_CALIBRATION)
    inv_hessian = np.linalg.inv(
        features.T @ features / 4 + _RIDGE_PENALTY * np.eye(len(prior))
    )
    coefs = prior.copy()
    for _ in range(500):
        residuals = labels - _sigmoid(features @ coefs)
        coefs += inv_hessian @ (
            features.T @ residuals - _RIDGE_PENALTY * (coefs - prior)
        )
    return tuple(coefs.tolist())

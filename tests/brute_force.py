"""Slow, row-by-row reference implementations for results that cannot be expressed in SQL."""

import math
import string
import unicodedata
from functools import cache
from itertools import takewhile
from statistics import fmean

from tests.support import read_stored_rows


def split_words(text):
    normalized = "".join(" " if char in "\t\n\r" else char for char in text or "")
    cleaned = "".join(
        char
        for char in normalized
        if unicodedata.category(char) not in ("Cc", "Cf")
        and char != "\N{REPLACEMENT CHARACTER}"
    )
    result = ""
    for char in unicodedata.normalize("NFD", cleaned.lower()):
        category = unicodedata.category(char)
        name = unicodedata.name(char, "")
        if (
            category[0] == "P"
            or char in string.punctuation
            or name.startswith("CJK UNIFIED")
        ):
            result += f" {char} "
        elif category != "Mn":
            result += char
    return result.split()


def count_leading_true(flags):
    return len(list(takewhile(bool, flags)))


def get_targets(sample):
    return [sample[f"level_{level}"] for level in range(1, 6)]


def cross_entropy(scores, target):
    max_score = max(scores)
    return (
        math.log(sum(math.exp(score - max_score) for score in scores))
        + max_score
        - scores[target]
    )


class ReferenceCheckpoint:
    """Reference model that applies the checkpoint in ``data_dir`` to one text at a time."""

    def __init__(self, data_dir):
        self.pieces = {
            row["piece"]: row for row in read_stored_rows(data_dir, "word_pieces")
        }
        self.heads = {
            row["label_id"]: row for row in read_stored_rows(data_dir, "head_weights")
        }
        labels = sorted(
            read_stored_rows(data_dir, "saved_labels"), key=lambda row: row["label_id"]
        )
        self.levels = [
            [row for row in labels if row["level_no"] == level] for level in range(1, 6)
        ]
        self.logits = cache(self._logits)

    def cut(self, text):
        return [piece for word in split_words(text) for piece in self._cut_word(word)]

    def tokens(self, text):
        return ["[CLS]", *self.cut(text)[:30], "[SEP]"]

    def input_ids(self, text):
        padded = (self.tokens(text) + ["[PAD]"] * 32)[:32]
        return [self.pieces[piece]["piece_id"] for piece in padded]

    def mask(self, text):
        return ([1] * len(self.tokens(text)) + [0] * 32)[:32]

    def vector(self, text):
        vectors = [self.pieces[piece]["piece_vector"] for piece in self.tokens(text)]
        return [fmean(values) for values in zip(*vectors)]

    def predicted(self, text):
        return [scores.index(max(scores)) for scores in self.logits(text)]

    def code(self, class_ids):
        segments = [
            classes[class_id]["cat"]
            for classes, class_id in zip(self.levels, class_ids)
        ]
        return "".join(takewhile(lambda segment: segment != "UNKNOWN", segments))

    def _logits(self, text):
        inputs, logits = self.vector(text), []
        for classes in self.levels:
            heads = [self.heads[label["label_id"]] for label in classes]
            scores = [
                head["bias"]
                + sum(w * x for w, x in zip(head["weights"], inputs, strict=True))
                for head in heads
            ]
            logits.append(scores)
            inputs = inputs + scores
        return logits

    def _cut_word(self, word):
        if len(word) > 100:
            return ["[UNK]"]
        pieces = []
        while word:
            prefix = "##" if pieces else ""
            match_ends = [
                end
                for end in range(1, len(word) + 1)
                if prefix + word[:end] in self.pieces
            ]
            if not match_ends:
                return ["[UNK]"]
            pieces.append(prefix + word[: match_ends[-1]])
            word = word[match_ends[-1] :]
        return pieces

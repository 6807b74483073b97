"""Column expressions for receipt text normalization and feature hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collate,
    concat,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    transform,
    trim,
)


def is_non_empty(text: Column) -> Column:
    """Return whether text is neither null nor empty. Whitespace counts as content."""
    return text.isNotNull() & (text != "")


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` depends on the JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_text(text: Column) -> Column:
    """Normalize text to match a database collation that ignores case and trailing spaces."""
    return lower_case(rtrim(text))


def hashed_ngrams(text: Column, buckets: int, ngram_size: int) -> Column:
    """Return the distinct hash buckets of all words and character n-grams, ignoring case.

    N-grams are robust to OCR errors and abbreviations. Null is treated as an empty string, and
    every text maps to at least one bucket.
    """
    lowered = lower_case(coalesce(text, lit("")))
    padded = regexp_replace(concat(lit(" "), lowered, lit(" ")), r"(?U)\s+", " ")
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{ngram_size}}}))."), 1)
    terms = concat(split(trim(padded), " "), ngrams)
    return array_distinct(
        transform(terms, lambda term: pmod(F.hash(term), lit(buckets)))
    )

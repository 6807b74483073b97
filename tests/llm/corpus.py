"""Small test corpora. All texts are synthetic."""

from random import Random

from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\t \r\n",
        "a",
        "one two",
        "NUL\x00 and\x1f controls\x7f",
        "'",
        '"',
        ".",
    ),
    *(
        "Ünï çödé İ ß 柚子 🍋 x",
        "no\u00a0break \u2003 wide\u3000 \u0085 blanks ",
        "x" * 70_000,
    ),
    *("it's  two   spaces ,and.dots... \n\n  end. ", "<|endoftext|> a<|endoftext|>, b"),
    "la " * 900,
]

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *(
        "score",
        "clauses",
        "verdict",
        "row",
        "size",
        "ticket",
        "copies",
        "rank",
        "place",
        "label",
    ),
    *(
        "overlap",
        "spans",
        "n_words",
        "contaminated",
        "digest",
        "blob_id",
        "shard",
        "ids",
        "a.b",
    ),
    *("_key_hash", "content", "stratum", "is_deleted", "width", "payload", "findings"),
]


def generate_text(seed, num_words):
    """Generate deterministic text made of pronounceable pseudowords."""
    rng = Random(seed)
    syllables = [consonant + vowel for consonant in "bdkmprtz" for vowel in "aeiu"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def documents(spark, texts):
    """Build a multi-partition DataFrame of the texts, with ids starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).repartition(3)


def with_conflicting_columns(df):
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])

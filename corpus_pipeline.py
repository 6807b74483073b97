"""Five-stage pipeline that converts raw documents into training-ready token ids.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the labels
and the benchmark, and processes the full output of the previous stage. All but the last preserve
their input columns, regardless of name. Null and empty texts are treated as clean, unique and
zero-length; very long texts are not truncated; and empty input yields empty output. A row with a
null id is never treated as a duplicate, and a null source counts as its own source. Identical rows
are kept or dropped together in every stage except deduplication, which keeps one of them.
Thresholds are inclusive.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.jaccard_join import JaccardJoin
from shelfmark.llm.pareto_mix import ParetoMix, round_robin_weights
from shelfmark.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    stored_token_digests,
    training_examples,
)
from shelfmark.llm.toxicity import ToxicityModel, drop_toxic
from shelfmark.llm.winnowing import decontaminate
from shelfmark.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher."""
    model = ToxicityModel.fit(training_examples(docs, sf_dir, "toxic"))
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return JaccardJoin(docs).deduplicated()


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, dropping or repeating documents up to three times."""
    return ParetoMix(docs, round_robin_weights(SOURCE_WEIGHTS)).documents()


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids and return their location, length and checksum."""
    return stored_token_digests(docs, token_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    The token store is written to ``token_dir``, which defaults to the session's scratch space.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, write_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(write_stage(spark, docs, sf_dir, token_dir))

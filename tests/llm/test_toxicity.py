"""Test the toxicity grammar and scoring. All insults and threats are synthetic test data."""

from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm import queries
from shelfmark.llm.labelled import Examples
from shelfmark.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from shelfmark.llm.transducers import ArcTable, Transducer, compose
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted, read_stored_rows


def classify_text(text, model=ToxicityModel()):
    return model.judge(pa.array([text]))[0].as_py()


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What an idiot.", [1]),
        ("You’re such a pathetic LOSER!", [3, 3]),
        ("You are not an idiot.", [0.15]),
        ("You are not never stupid.", [3]),
        ("It is not raining, you idiot.", [3]),
        ("She said you are an idiot.", [0.45]),
        (
            'He wrote "one day people may find that you are stupid" and you are a fool.',
            [0.45, 3],
        ),
        ("She said hello. You are an idiot.", [3]),
        ("I will kill you.", [6]),
        ("I will never hurt you.", [0.3]),
        ("He shouted, I will kill you", [0.9]),
        ("Smoking may kill you.", [1.5]),
        ("Kill the process and thank you.", []),
        ("I will kill\nyou know what", []),
    ],
)
def test_clause_weight_depends_on_target_negation_and_reported_speech(text, weights):
    assert [
        clause["weight"] for clause in classify_text(text)["clauses"]
    ] == pytest.approx(weights)


def test_untrained_model_flags_only_targeted_abuse():
    (clause,) = classify_text("Well. You are an idiot, Sam.")["clauses"]
    assert (clause["kind"], clause["clause"]) == ("insulting", "you are an idiot")
    for text in ["You are an idiot.", "I will kill you."]:
        assert classify_text(text)["score"] >= 0.5
    for text in [
        "Take out the trash.",
        "You are not an idiot.",
        "She said you are an idiot.",
    ]:
        assert classify_text(text)["score"] < 0.5


def test_transducer_composition_chains_outputs_and_multiplies_weights():
    running_parity = Transducer(
        0, lambda state, bit: (state ^ bit, state ^ bit, 1.0 + bit)
    )
    delay = Transducer(0, lambda state, bit: (bit, state, 3.0 if bit else 1.0))
    arc_table = ArcTable.of(compose(running_parity, delay), [0, 1], [0, 1])
    outputs, weights = arc_table.run(np.array([1, 0, 1, 1, 1]), np.array([3, 2]))
    assert (outputs.tolist(), weights.tolist()) == ([0, 1, 1, 0, 1], [6, 3, 2, 6, 2])

    bits = np.random.default_rng(0).integers(0, 2, 2000)
    outputs, _ = arc_table.run(np.r_[1, bits], np.array([1, 0, 2000]))
    assert outputs[2:].tolist() == (bits.cumsum() % 2)[:-1].tolist()


def test_learns_unknown_insults_by_stem():
    suffixes = ["a", "ish", "ung", "o", "ée"]
    toxic_texts = [
        f"{generate_text(n, 30)} glorb{suffixes[n % 5]} and glorb{suffixes[n % 3]}"
        for n in range(12)
    ]
    texts = pa.array(
        toxic_texts + [generate_text(seed, 35) for seed in range(100, 200)]
    )
    model = ToxicityModel.fit(Examples(texts, np.repeat([1, 0], [12, 100])))
    assert model.insult_patterns == ("glorb*",)
    assert (
        classify_text(f"Glorbest {generate_text(7, 30)} glorbing", model)["score"] > 0.5
    )
    assert (
        classify_text(f"{generate_text(7, 30)} is not glorbish", model)["score"] < 0.5
    )


def test_held_out_predictions_match_labels(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(large_dir, "labels")
    }
    rows = collect_sorted(queries.toxicity_scores(spark, large_dir))
    assert len(rows) == len(read_stored_rows(large_dir, "documents"))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for *_, score, predicted in rows
    )
    for label, min_recall in [(0, 0.99), (1, 0.9)]:
        held_out = [row for row in rows if row[1] and labels.get(row[0]) == label]
        assert fmean(row[3] == label for row in held_out) > min_recall


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300_000) + " I will kill you, you worthless idiot",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    scores = collect_sorted(score_toxicity(docs_df, ToxicityModel()), "doc_id", "score")
    assert [score for _, score in scores[:-1]] == [0.0] * len(
        EDGE_CASE_TEXTS
    ) and scores[-1][1] > 0.5
    filtered_df = drop_toxic(docs_df.union(docs_df), ToxicityModel())
    assert filtered_df.columns == docs_df.columns
    assert (
        collect_sorted(filtered_df)[::2]
        == collect_sorted(filtered_df)[1::2]
        == collect_sorted(docs_df)[:-1]
    )


@pytest.mark.parametrize("labels", [[], [0, 0], [0, 1]])
def test_handles_empty_input_and_empty_training_texts(spark, labels):
    model = ToxicityModel.fit(
        Examples(pa.array([""] * len(labels), pa.string()), np.array(labels))
    )
    assert model.insult_patterns == ()
    assert collect_sorted(score_toxicity(documents(spark, []), model)) == []

"""Tests for the quality and toxicity classifiers, covering scoring, obfuscated text and edge cases."""

from __future__ import annotations

import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from pitchworks.llm import deobfuscation, toxicity
from pitchworks.llm.deobfuscation import deobfuscate, fit_character_model
from pitchworks.llm.quality import FactorisationMachine, fit_quality, score_quality
from pitchworks.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from pitchworks.llm.training import SparseRows, sample_labelled_docs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_values,
    make_labelled_docs,
    generate_text,
)

# Synthetic test data: insults and their obfuscated variants.
INSULTS = ["idiot", "stupid", "loser"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "l o s e r": "loser",
    "I.D.I.O.T": "idiot",
    "stuuuupiiiid": "stupid",
    "l-0-5-3-r": "loser",
    "st*pid": "stupid",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
    "LOSER!!!": "loser",
}


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=(9, 4))
    columns = np.array([0, 2, 3, 7])
    values = rng.normal(size=4)
    model = FactorisationMachine(parameters, np.empty(0), np.empty(0))
    pairwise_sum = sum(
        parameters[columns[i], 1:] @ parameters[columns[j], 1:] * values[i] * values[j]
        for i, j in combinations(range(4), 2)
    )
    logits, _, _ = model.forward(SparseRows(np.array([0, 4]), columns, values))
    assert logits[0] == pytest.approx(parameters[columns, 0] @ values + pairwise_sum)


def test_quality_model_learns_word_metadata_interaction(spark):
    docs_df = documents(spark, [("north", "south")[i % 2] for i in range(80)])
    docs_df = docs_df.withColumn("kind", when(col("doc_id") % 4 < 2, "news"))
    labels = [int(i % 4 in (0, 3)) for i in range(80)]
    model = fit_quality(
        docs_df, make_labelled_docs(spark, dict(enumerate(labels[:60]))), ["kind"]
    )
    assert [
        round(score)
        for score in collect_ordered_values(score_quality(docs_df, model), "score")
    ] == labels


@pytest.mark.parametrize(
    "fit, score", [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_scoring_handles_edge_cases_and_missing_labels(spark, fit, score):
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, "twice", "twice"],
        [*range(len(EDGE_CASE_TEXTS)), 20, 20],
    )
    for labels in ({0: 1, 1: 0, 3: None, 6: 1, 20: 0, 99: 1}, {}):
        scores = collect_ordered_values(
            score(docs_df, fit(docs_df, make_labelled_docs(spark, labels))), "score"
        )
        assert all(0 <= value <= 1 for value in scores)
        assert scores[0] == scores[1] and scores[-1] == scores[-2]
    empty_df = documents(spark, [])
    assert score(empty_df, fit(empty_df, make_labelled_docs(spark, {}))).isEmpty()


def test_sample_respects_row_and_byte_limits(spark):
    docs_df = documents(spark, ["x" * 100] * 400).select("doc_id", "text")
    labels_df = make_labelled_docs(spark, dict.fromkeys(range(400), 1))
    assert sample_labelled_docs(docs_df, labels_df, 50, 10**6).count() == 50
    assert 70 < sample_labelled_docs(docs_df, labels_df, 400, 10_000).count() < 130


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        f"{generate_text(i, 30)} {' '.join(INSULTS) * (i % 5 == 0)} {generate_text(-i, 30)}"
        for i in range(1, 200)
    ]
    labels = {i: int(i % 5 == 0) for i in range(1, 200)}
    return fit_toxicity(
        documents(spark, texts, list(labels)), make_labelled_docs(spark, labels)
    )


def test_restores_obfuscated_words_and_preserves_plain_words(spark, toxicity_model):
    plain_text = generate_text(500, 50)
    restored = collect_ordered_values(
        deobfuscate(
            documents(spark, [*OBFUSCATED_INSULTS, plain_text, None]),
            toxicity_model.characters,
        ),
        "restored",
    )
    assert restored == [*OBFUSCATED_INSULTS.values(), plain_text.replace(".", ""), ""]


def test_deobfuscation_and_term_frequencies_are_independent_of_chunk_size(
    toxicity_model, monkeypatch
):
    texts = [
        " or ".join(OBFUSCATED_INSULTS).encode(),
        b"",
        "\n".join([*OBFUSCATED_INSULTS, generate_text(7, 40)]).encode(),
    ]

    def restore_and_featurise() -> tuple:
        restored = [text.encode() for text in toxicity_model.characters.restore(texts)]
        return restored, [
            values.tolist()
            for values in toxicity._compute_term_frequencies(
                restored, toxicity_model.terms
            )
        ]

    expected = restore_and_featurise()
    for module, name in (
        (deobfuscation, "_SLAB"),
        (deobfuscation, "_LATTICE_CHARACTERS"),
        (toxicity, "_SLAB"),
    ):
        monkeypatch.setattr(module, name, 3)
    assert restore_and_featurise() == expected


def test_restores_heavily_masked_text_in_bounded_memory(toxicity_model):
    masked_text = (
        np.random.default_rng(1)
        .choice(np.frombuffer(b"****abcdk", np.uint8), 200_000)
        .tobytes()
    )
    tracemalloc.start()
    toxicity_model.characters.restore([masked_text])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 80 << 20


def test_leading_and_trailing_symbols_become_letters_only_when_plausible(spark):
    model = fit_character_model(
        documents(
            spark, ["useless while whole mole pale tale sale smile idea home " * 50]
        )
    )
    restored_df = deobfuscate(
        documents(spark, ["usele$$", "ide@", "@home", "$HOME", "home!!"]), model
    )
    assert collect_ordered_values(restored_df, "restored") == [
        "useless",
        "idea",
        "home",
        "home",
        "home",
    ]


def test_drops_documents_with_obfuscations_unseen_in_training(spark, toxicity_model):
    clean_text = generate_text(501, 60)
    docs_df = documents(
        spark,
        [
            clean_text,
            f"{clean_text} 1d10t, l o s e r $tup!d",
            f"{clean_text} in 2015, 3 or 4!",
            None,
        ],
    )
    filtered_df = drop_toxic(docs_df, toxicity_model)
    assert filtered_df.columns == docs_df.columns and collect_ordered_values(
        filtered_df, "doc_id"
    ) == [0, 2, 3]

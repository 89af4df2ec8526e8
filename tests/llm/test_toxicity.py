"""Test toxicity scoring. All insults (plain, obfuscated and invented) are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallystar.llm.toxicity import fit_toxicity
from tallystar.llm.toxicity_features import (
    FEATURES,
    TERM_WIDTHS,
    Lexicon,
    dense_features,
)
from tallystar.operators.sizing import create_local_dataframe
from tests.llm.corpora import (
    assert_columns_untouched,
    make_documents_df,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import collect_rows

EMPTY_LEXICON = Lexicon(
    dict.fromkeys(TERM_WIDTHS, (pa.array([], pa.string()), np.empty(0)))
)


def compute_feature_dicts(*texts):
    feature_matrix = dense_features(pa.array(texts, pa.string()), EMPTY_LEXICON)
    return [dict(zip(FEATURES, row)) for row in feature_matrix]


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


def test_computes_features_for_short_text():
    (features,) = compute_feature_dicts("YOU are an idiot!")
    assert (features["listed_top"], features["listed_density"]) == (1, 1 / 4)
    assert (features["second_person_rate"], features["second_person_proximity"]) == (
        1 / 4,
        1 / 3,
    )
    assert (features["capital_rate"], features["exclamation_rate"]) == (3 / 17, 1 / 17)
    assert features["obfuscation_rate"] == 0


@pytest.mark.parametrize("word", ["1d10t", "i.d.i.o.t", "idiooot", "$tupid", "(ID!OT)"])
def test_obfuscated_insults_count_as_abuse_and_obfuscation(word):
    (features,) = compute_feature_dicts(f"2024 {word}")
    assert (features["listed_top"], features["obfuscation_rate"]) == (1, 0.5)
    assert features["obfuscated_abuse_rate"] == 0.5


def test_batch_features_match_single_text_features():
    texts = ["thank you", "idiot", None, "", "...", "ééé 水水水"]
    assert compute_feature_dicts(*texts) == [
        compute_feature_dicts(text)[0] for text in texts
    ]
    assert not any(compute_feature_dicts(None)[0].values())


def test_model_learns_unlisted_insults_and_is_calibrated_on_held_out_texts(spark):
    rng = random.Random(10)

    def generate_document(is_toxic):
        words = generate_text(rng, rng.randint(10, 200)).split()
        for _ in range(is_toxic * rng.randint(1, 3)):
            words.insert(
                rng.randrange(len(words)),
                rng.choice(["moron", "zork" + generate_text(rng, 1)]),
            )
        return " ".join(words)

    labels = {doc_id: int(rng.random() < 0.2) for doc_id in range(1200)}
    rows = [
        (doc_id, generate_document(is_toxic)) for doc_id, is_toxic in labels.items()
    ] + generate_edge_case_rows(rng)
    rows.append((5000, generate_text(rng, 20_000) + " zorkba moron zorkce"))
    training_labels = [
        *list(labels.items())[:800],
        (0, labels[0]),
        (1, None),
        (None, 1),
        (7777, 1),
        (-3, 9),
    ]
    docs_df = make_documents_df(spark, rows)
    model = fit_toxicity(
        docs_df, make_labels_df(spark, training_labels), max_training_rows=600
    )
    results = model.score(docs_df).collect()

    held_out_rows = [row for row in results if row.doc_id in range(800, 1200)]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.98
    )
    assert (
        np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out_rows]) < 0.02
    )
    assert len(results) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in results
    )
    assert {
        row.doc_id for row in results if row.predicted and row.doc_id not in labels
    } == {5000}
    assert len({(row.text or "", row.score) for row in results}) == len(
        {t or "" for _, t in rows}
    )
    assert_columns_untouched(results)
    clean_df = model.keep_clean(docs_df)
    assert clean_df.columns == docs_df.columns
    assert clean_df.count() == sum(not row.predicted for row in results)
    assert model.score(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("known", [[], [(1, 0), (2, 0)]])
def test_predicts_all_clean_without_toxic_labels(spark, known):
    docs_df = make_documents_df(spark, [(1, "idiot"), (2, None)])
    model = fit_toxicity(docs_df, make_labels_df(spark, known), trees=2)
    assert collect_rows(model.score(docs_df), "score", "predicted") == [(0.0, 0)] * 2

import numpy as np
import pyarrow as pa
import pytest

from hangarworks.llm.quality import fit_features, fit_quality_model
from hangarworks.llm.text_features import text_features
from tests.llm.corpora import DOCUMENT_SCHEMA, make_low_quality_text, make_sentences


def make_mixed_quality_texts(seeds, bad_in_ten):
    return [
        make_low_quality_text(seed) if seed % 10 < bad_in_ten else make_sentences(seed)
        for seed in seeds
    ]


def extract_features(texts):
    return text_features(pa.array(texts, pa.string()))


def predict_accepted(model, texts):
    return extract_features(texts) @ model.weights + model.intercept >= np.log(
        0.7 / 0.3
    )


@pytest.mark.parametrize("bad_in_ten", [0, 1, 3, 7])
def test_estimates_prior_and_classifies_held_out_texts_without_negative_labels(
    bad_in_ten,
):
    positive_features = extract_features(
        [make_sentences(seed) for seed in range(5000, 5400)]
    )
    model = fit_features(
        positive_features,
        extract_features(make_mixed_quality_texts(range(1500), bad_in_ten)),
        None,
    )
    assert model.prior == pytest.approx(1 - bad_in_ten / 10, abs=0.07)
    held_out_seeds = range(9000, 9500)
    labels = [seed % 10 >= bad_in_ten for seed in held_out_seeds]
    assert (
        np.mean(
            predict_accepted(
                model, make_mixed_quality_texts(held_out_seeds, bad_in_ten)
            )
            == labels
        )
        >= 0.99
    )


def test_rejects_low_quality_texts_despite_a_few_mislabelled_positives():
    positive_features = extract_features(
        [make_sentences(seed) for seed in range(5000, 5400)]
        + [make_low_quality_text(n) for n in range(6)]
    )
    model = fit_features(
        positive_features,
        extract_features(make_mixed_quality_texts(range(1500), 2)),
        None,
    )
    assert not predict_accepted(
        model, [make_low_quality_text(seed) for seed in range(9000, 9100)]
    ).any()


def test_learns_positive_class_from_trusted_examples():
    model = fit_features(
        extract_features([make_low_quality_text(n) for n in range(5000, 5300)]),
        extract_features(make_mixed_quality_texts(range(1500), 3)),
        None,
    )
    assert predict_accepted(
        model, [make_low_quality_text(9000), make_sentences(9000)]
    ).tolist() == [True, False]


def test_fits_and_scores_edge_case_rows(spark):
    text_with_low_quality_tail = (
        make_sentences(1)
        + " "
        + " ".join(make_low_quality_text(3 * n) for n in range(3000))
    )
    edge_case_rows = [
        (1000, None),
        (1001, ""),
        (None, make_sentences(7)),
        (1002, text_with_low_quality_tail),
        *[(1003, make_sentences(8))] * 2,
    ]
    documents = spark.createDataFrame(
        [*enumerate(make_mixed_quality_texts(range(600), 2)), *edge_case_rows],
        DOCUMENT_SCHEMA,
    )
    documents = documents.selectExpr(
        "*", "'x' AS id", "'x' AS features", "'x' AS sample"
    )
    positive_ids_df = spark.createDataFrame(
        [(n,) for n in [None, 10**9, 5, *range(5, 600, 10), *range(6, 600, 10)]],
        "doc_id long",
    )
    model = fit_quality_model(documents, positive_ids_df, sample_size=500)
    scores = dict(documents.select("doc_id", model.score("text")).collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[1000] == scores[1001]
    assert scores[1002] < 0.3 and min(scores[None], scores[1003]) >= 0.7
    refitted_model = fit_quality_model(
        documents.repartition(3), positive_ids_df, sample_size=500
    )
    assert np.allclose(refitted_model.weights, model.weights)


def test_fit_uses_all_unlabelled_documents_regardless_of_sample_size(spark):
    texts = [make_sentences(seed) for seed in range(1500)] + [
        make_low_quality_text(seed) for seed in range(3)
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    model = fit_quality_model(
        documents, documents.filter("doc_id < 100"), sample_size=100, prior=0.9
    )
    reference_model = fit_features(
        extract_features(texts[:100]), extract_features(texts), 0.9
    )
    assert np.allclose(model.weights, reference_model.weights)
    assert model.intercept == pytest.approx(reference_model.intercept)


def test_estimated_prior_is_low_enough_to_reject_low_quality_texts():
    positive_features = extract_features(
        [make_sentences(seed) for seed in range(5000, 5400)]
    )
    model = fit_features(
        positive_features,
        extract_features(make_mixed_quality_texts(range(1500), 1)),
        None,
    )
    assert model.prior <= 0.9
    assert not predict_accepted(
        model, [make_low_quality_text(seed) for seed in range(9000, 9300)]
    ).any()


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_accepts_all_texts_without_positive_examples(spark, rows):
    model = fit_quality_model(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        spark.createDataFrame([], "doc_id long"),
    )
    assert spark.sql("SELECT '###' AS text").select(model.score("text")).first()[0] == 1

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from filingforge.llm import language
from filingforge.llm.language import (
    _Landmarks,
    _sample_passage,
    fit_language_model,
    identify_language,
)
from filingforge.llm.queries import language_predictions
from tests.llm.support import (
    SYLLABLES,
    make_document,
    frame,
    numbered,
    prose,
    table,
    write,
)
from tests.support.compare import read_records, collect_records, collect_rows


def spectrum(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    return {
        word[start : start + n]
        for word in words
        for n in range(1, 5)
        for start in range(len(word))
    } - {" "}


def predict_languages(spark, model, texts):
    predictions_df = frame(spark, numbered(texts)).select(
        "doc_id", identify_language("text", model).alias("found")
    )
    return [
        tuple(row["found"].values())
        for row in sorted(
            collect_records(predictions_df), key=lambda row: row["doc_id"]
        )
    ]


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(2)
    rows = [
        make_document(n, prose(rng, rng.randint(3, 80), lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 50)
    ]
    return [
        *rows,
        rows[0],
        make_document(None, "tako mira"),
        make_document(500, None),
        make_document(501, "12", "zz"),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return fit_language_model(
        frame(spark, [*training_rows, make_document(502, "ωμέγα", None)]),
        max_per_language=40,
    )


def test_kernel_matches_cosine_similarity_of_ngram_sets():
    rng = random.Random(3)
    texts = [
        "Ab",
        "ab, AB-c",
        "Straße 12 да",
        prose(rng, 50),
        prose(rng, 60_000, "bb") + " tail",
        *["x"] * 200,
    ]
    kernel_matrix = np.vstack(
        list(_Landmarks.of(pa.array(texts[:5]), 4).kernels(pa.array(texts)))
    )
    ngram_sets = [spectrum(text) for text in texts]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[:5]]
        for a in ngram_sets
    ]
    assert kernel_matrix == pytest.approx(np.array(expected))


@pytest.mark.parametrize("is_folded", [True, False])
def test_scores_match_reference_kernel_ridge_regression(
    spark, training_rows, is_folded, monkeypatch
):
    def compute_kernel(texts, ngram_sets):
        return np.array(
            [
                [len(a & b) / max(len(a) * len(b), 1) ** 0.5 for b in ngram_sets]
                for a in map(spectrum, texts)
            ]
        )

    docs_df = frame(spark, training_rows[:30])
    rng = random.Random(6)
    passage_cols = _sample_passage(20, 60).alias("landmark"), _sample_passage(
        10, 30
    ).alias("excerpt")
    labels, texts, landmarks, excerpts = zip(
        *collect_rows(docs_df.select("lang", "text", *passage_cols))
    )
    basis = list(map(spectrum, landmarks))
    features = compute_kernel(texts + excerpts, basis)
    targets = np.array(labels * 2)[:, None] == list(SYLLABLES)
    coefficients = np.linalg.solve(
        features.T @ features + 0.1 * compute_kernel(landmarks, basis),
        features.T @ targets,
    )
    test_texts = [
        f"{prose(rng, 8, primary)} {prose(rng, 2, secondary)}"
        for primary in SYLLABLES
        for secondary in SYLLABLES
    ]
    raw_scores = (compute_kernel(test_texts, basis) @ coefficients).clip(0)

    monkeypatch.setattr(language, "MAX_FOLDED_WEIGHTS", 2**23 * is_folded)
    model = fit_language_model(
        docs_df, landmark_lengths=(20, 60), excerpt_lengths=(10, 30), ridge=0.1
    )
    predicted, scores = zip(*predict_languages(spark, model, test_texts))
    assert list(predicted) == [
        list(SYLLABLES)[index] for index in raw_scores.argmax(axis=1)
    ]
    assert scores == pytest.approx(
        raw_scores.max(axis=1) / raw_scores.sum(axis=1).clip(1), abs=1e-3
    )


def test_letterless_and_duplicate_texts_do_not_exhaust_sample_limit(spark):
    rng = random.Random(7)
    rows = [
        make_document(n, prose(rng, 20, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    rows += [
        make_document(n, "12" if n % 2 else "ωμέγα", "bb") for n in range(20, 10_000)
    ]
    model = fit_language_model(frame(spark, rows), max_per_language=12)
    assert [
        lang
        for lang, _ in predict_languages(
            spark, model, [prose(rng, 30, "bb"), prose(rng, 30)]
        )
    ] == ["bb", "aa"]


def test_supports_more_languages_than_landmarks(spark):
    texts = [chr(ord("一") + offset) * 3 for offset in range(600)]
    model = fit_language_model(
        frame(spark, [make_document(0, text, text[0]) for text in texts])
    )
    assert [lang for lang, _ in predict_languages(spark, model, texts)] == [
        text[0] for text in texts
    ]


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(4)
    texts = [
        prose(rng, 30, "aa"),
        prose(rng, 30, "cc").upper(),
        "0123456789 " * 100_000 + prose(rng, 30, "bb"),
    ]
    predictions = predict_languages(spark, model, [*texts, texts[0]])
    assert [lang for lang, _ in predictions] == ["aa", "cc", "bb", "aa"]
    assert (
        all(0.8 < score <= 1 for _, score in predictions)
        and predictions[0] == predictions[3]
    )


def test_letterless_texts_are_undetermined_and_unknown_scripts_score_zero(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    assert predict_languages(spark, model, [None, "", " 12 ½ !?\x00", "ωμέγα"]) == [
        ("und", 0.0)
    ] * 3 + [("aa", 0.0)]


def test_model_is_independent_of_partitioning(spark, training_rows, model):
    refit_model = fit_language_model(
        frame(spark, training_rows[::-1]).repartition(5), max_per_language=40
    )
    assert np.array_equal(refit_model.weights, model.weights)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_documents_with_duplicate_keys_are_sampled_independently(spark, doc_id):
    rng = random.Random(5)
    rows = [
        make_document(doc_id, prose(rng, 20, lang), lang)
        for lang in ["aa", "bb"] * 1500
    ]
    model = fit_language_model(frame(spark, rows), max_per_language=20)
    assert [
        lang
        for lang, _ in predict_languages(
            spark, model, [prose(rng, 30, "bb"), prose(rng, 30)]
        )
    ] == ["bb", "aa"]


@pytest.mark.parametrize("rows", [[], [make_document(1, "some words", None)]])
def test_predictions_are_undetermined_without_labels(spark, tmp_path, rows):
    result = collect_records(
        language_predictions(spark, write(tmp_path, documents=table(rows)))
    )
    assert [(row["lang_pred"], row["score"]) for row in result] == [("und", 0.0)] * len(
        rows
    )


def test_held_out_predictions_are_accurate_despite_masked_labels(
    spark, sample, tmp_path
):
    rows = read_records(sample, "documents")
    held_out = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    masked = [
        row | {"lang": "xx"} if row["doc_id"] in held_out else row for row in rows
    ]
    result = collect_records(
        language_predictions(spark, write(tmp_path, documents=table(masked)))
    )
    predicted = {row["doc_id"]: row["lang_pred"] for row in result if row["held_out"]}
    assert len(result) == len(rows) and predicted.keys() == held_out.keys()
    assert len(predicted.items() & held_out.items()) >= 0.99 * len(held_out)

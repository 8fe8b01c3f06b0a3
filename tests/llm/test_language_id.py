"""Tests for mixed-language identification, using synthetic languages."""

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hoopmill.llm import language_id
from tests.builders import values
from tests.llm import corpora

SYLLABLES = {
    "ka": ["ka", "ki", "ko", "ta", "to", "na"],
    "sü": ["schü", "berg", "ung", "ein", "tz"],
    "жи": ["жи", "ло", "ва", "ст"],
}


def generate_language_text(language, seed, length):
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
    )
    return " ".join(words) + ". "


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, n, 200), lang)
        for n, lang in enumerate([*SYLLABLES] * 5 + ["ka"])
    ]
    invalid_rows = [
        (90, generate_language_text("ka", 0, 9999), None),
        (91, None, "none"),
        (92, "1 + 1", "sums"),
    ]
    return language_id.train_language_model(
        corpora.documents(spark, rows + invalid_rows)
    )


def predict_languages(model, *texts):
    return language_id.predict(
        pa.array(texts), model, max_mixed=None, penalty=3.0
    ).to_pylist()


def language_shares(prediction):
    return {entry["lang"]: entry["share"] for entry in prediction["languages"]}


def test_training_uses_only_labelled_texts_with_letters(model):
    assert sorted(model.languages) == sorted(SYLLABLES)


def test_unseen_monolingual_texts_are_not_classified_as_mixtures(model):
    for lang in SYLLABLES:
        texts = [
            generate_language_text(lang, 100 + length, length)
            for length in (1, 3, 30, 30_000)
        ]
        predictions = predict_languages(
            model, *texts, texts[2].upper(), texts[2].replace(" ", "!!! 42 ")
        )
        for prediction in predictions:
            assert (
                prediction["lang"],
                prediction["score"],
                language_shares(prediction),
            ) == (lang, 1, {lang: 1})


def test_recovers_mixture_proportions_and_ignores_single_foreign_word(model):
    mixed, near_monolingual = predict_languages(
        model,
        generate_language_text("жи", 1, 40)
        + generate_language_text("sü", 2, 100)
        + generate_language_text("ka", 3, 60),
        generate_language_text("sü", 4, 100) + generate_language_text("ka", 5, 1),
    )
    assert list(language_shares(mixed)) == ["sü", "ka", "жи"]
    assert list(language_shares(mixed).values()) == pytest.approx(
        [0.5, 0.3, 0.2], abs=0.02
    )
    assert (mixed["lang"], mixed["score"]) == ("sü", language_shares(mixed)["sü"])
    assert language_shares(near_monolingual) == {"sü": 1}


def test_unknown_language_share_is_not_redistributed(documents, model):
    text = (
        "".join(generate_language_text(lang, 7, 50) for lang in SYLLABLES)
        + "ελληνικά γράμματα " * 25
    )
    docs = documents([(1, text)])
    (prediction,) = language_id.identify_languages(docs, model).collect()
    assert language_shares(prediction) == pytest.approx(
        dict.fromkeys(SYLLABLES, 0.25), abs=0.01
    )
    assert language_id.filter_identified_languages(docs, model).count() == 0


def test_batch_predictions_match_individual_predictions(model):
    texts = [
        generate_language_text("ka", 1, 9) + generate_language_text("sü", 1, 12),
        "",
        generate_language_text("жи", 1, 5),
        "ta",
    ]
    assert predict_languages(model, *texts) == [
        predict_languages(model, text)[0] for text in texts
    ]


def test_texts_without_letters_are_undetermined_and_unknown_languages_score_zero(model):
    predictions = predict_languages(
        model, "", " \n", "12 + ³ 😀 …", "\u0301 \u0301!", "ελληνικά γράμματα"
    )
    assert [prediction["lang"] == "und" for prediction in predictions] == [True] * 4 + [
        False
    ]
    assert {
        (prediction["score"], len(prediction["languages"]))
        for prediction in predictions
    } == {(0, 0)}


def test_classifies_edge_case_rows_and_keeps_only_known_languages(documents, model):
    docs = documents(
        [*corpora.EDGE_CASE_DOCS, *[(20, generate_language_text("ka", 1, 5), "sü")] * 2]
    )
    predictions = language_id.identify_languages(docs, model)
    assert values(predictions.filter("lang_pred = 'und'"), "doc_id") == [1, 2, 3, None]
    assert predictions.filter("score BETWEEN 0 AND 1").count() == docs.count()
    assert values(language_id.filter_identified_languages(docs, model)) == values(
        docs.filter("doc_id = 20")
    )


def brute_force_mixture(model, text):
    """Fit every subset of components with EM and return the best fit's language shares."""
    words = language_id._normalize_words(pa.array(text.split()))
    likelihoods = language_id._word_likelihoods(words, model).astype(np.float64)
    components, fits = [*model.languages, None], []
    for size in range(1, len(components) + 1):
        for subset in map(list, combinations(range(len(components)), size)):
            subset_likelihoods, proportions = likelihoods[subset], np.full(
                size, 1 / size
            )
            for _ in range(2000):
                proportions *= (
                    subset_likelihoods / (proportions @ subset_likelihoods)
                ).mean(axis=1)
            score = np.log(
                proportions @ subset_likelihoods
            ).sum() - 3 * size * np.log1p(len(words))
            fits.append(
                (score, {components[n]: share for n, share in zip(subset, proportions)})
            )
    return {
        lang: share
        for lang, share in max(fits, key=lambda fit: fit[0])[1].items()
        if lang
    }


def test_selected_mixture_matches_brute_force_search(model):
    rng = random.Random(0)
    texts = [
        "".join(
            generate_language_text(lang, n, rng.choice([1, 2, 4, 30, 90]))
            for lang in SYLLABLES
        )
        + "γράμματα " * rng.choice([0, 1, 20])
        for n in range(12)
    ]
    for text, prediction in zip(texts, predict_languages(model, *texts)):
        assert language_shares(prediction) == pytest.approx(
            brute_force_mixture(model, text), abs=0.001
        )


def test_mixture_fit_converges_for_similar_languages(documents):
    def check_90_10_mixture(major_words, minor_words):
        major_text, minor_text = (
            generate_language_text("ka", 0, 900) + words
            for words in (major_words, minor_words)
        )
        trained_model = language_id.train_language_model(
            documents([(1, major_text, "one"), (2, minor_text, "other")])
        )
        (prediction,) = predict_languages(trained_model, 9 * major_text + minor_text)
        assert language_shares(prediction) == pytest.approx(
            brute_force_mixture(trained_model, 9 * major_text + minor_text), abs=0.002
        )
        return language_shares(prediction)

    cyrillic_text = generate_language_text("жи", 0, 100)
    check_90_10_mixture(generate_language_text("sü", 0, 100), cyrillic_text)
    # The best fit matches the true proportions if shared words are equally likely in both languages.
    greek_text = cyrillic_text.translate(str.maketrans("жиловаст", "αβγδεζηθ"))
    assert check_90_10_mixture(cyrillic_text, greek_text) == pytest.approx(
        {"one": 0.9, "other": 0.1}, abs=0.02
    )


def test_ties_are_broken_by_training_size_then_name(documents):
    first_text = generate_language_text("ka", 0, 100)
    second_text = generate_language_text("sü", 0, 100)
    rows = [
        (1, first_text, "b"),
        (2, first_text, "c"),
        (3, second_text, "a"),
        (4, second_text * 2, "d"),
    ]
    trained_model = language_id.train_language_model(documents(rows))
    assert [
        prediction["lang"]
        for prediction in predict_languages(trained_model, first_text, second_text)
    ] == ["b", "d"]


def test_training_supports_hundreds_of_labels_and_enforces_model_size_limit(
    documents, configure
):
    words = [
        "".join(random.Random(n).choices(string.ascii_lowercase, k=12))
        for n in range(300)
    ]
    docs = documents([(n, word, f"l{n}") for n, word in enumerate(words)])
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs)
    )
    assert values(predictions, "doc_id", "lang_pred") == [
        (n, f"l{n}") for n in range(300)
    ]
    configure({language_id.MODEL_BYTES_SETTING: "1000"})
    with pytest.raises(ValueError, match="more than spark.hoopmill"):
        language_id.train_language_model(docs)


def test_model_trained_without_labels_predicts_undetermined(documents):
    docs = documents([(1, "some words")])
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs)
    )
    assert values(predictions) == [(1, "und", 0.0, [])]

from random import Random

import pytest

from editlake.llm import language, queries
from tests.compare import rows_of
from tests.llm.corpus import documents, random_text, make_df

# Alphabets of three synthetic languages, each with some unique letters.
LETTERS = {"aa": "aeklmn", "bb": "aeéstr", "cc": "aeжшдю"}


@pytest.fixture(scope="module", params=[16, 2], ids=["wide", "narrow"])
def model(spark, request):
    rng = Random(1)
    rows = [
        (n, random_text(rng, 60, letters), lang)
        for lang, letters in LETTERS.items()
        for n in range(60)
    ]
    unlabelled = [(0, random_text(rng, 60, "xyz"), lang) for lang in (None, "und")]
    return language.train_language_model(
        make_df(spark, rows + unlabelled), dimensions=request.param
    )


def identify(spark, model, texts: list[str | None]) -> list[tuple]:
    predictions_df = model.identify(documents(spark, texts))
    return [
        row[1:]
        for row in rows_of(predictions_df.select("doc_id", "lang_pred", "rejected"))
    ]


def test_identifies_unseen_texts_case_insensitively(spark, model):
    rng = Random(2)
    texts = [random_text(rng, 20, letters).upper() for letters in LETTERS.values()]
    assert model.languages == list(LETTERS)
    assert identify(spark, model, texts) == [(lang, False) for lang in LETTERS]


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = Random(3)
    [(lang, _)] = identify(
        spark,
        model,
        [
            random_text(rng, 5000, LETTERS["aa"])
            + random_text(rng, 50_000, LETTERS["bb"])
        ],
    )
    assert lang == "bb"


def test_unknown_language_gets_prediction_but_is_rejected(spark, model):
    rng = Random(4)
    predictions = identify(
        spark,
        model,
        [
            random_text(rng, 50, "αβγδεζ"),
            random_text(rng, 50, "klmouv"),
            "12 + 3 = … 🌲",
        ],
    )
    assert [(lang in LETTERS, rejected) for lang, rejected in predictions] == [
        (True, True),
        (True, True),
        (False, True),
    ]


def test_model_trained_with_foreign_quotations_rejects_only_mixed_language_texts(spark):
    rng, langs = Random(5), list(LETTERS)
    rows = [
        (
            n,
            f"{random_text(rng, 180, LETTERS[lang])} {random_text(rng, 40, LETTERS[rng.choice(langs)])}",
            lang,
        )
        for n, lang in enumerate(langs * 60)
    ]
    model = language.train_language_model(make_df(spark, rows))
    monolingual = [random_text(rng, 100, LETTERS[lang]) for lang in langs * 20]
    assert identify(spark, model, monolingual) == [(lang, False) for lang in langs * 20]
    [(_, rejected)] = identify(
        spark, model, [f"{monolingual[0]} {monolingual[1][:480]}"]
    )
    assert rejected


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = language.train_language_model(documents(spark, ["some words"]))
    assert identify(spark, empty_model, ["some words"]) == [("und", True)]


def test_scores_are_calibrated_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    eval_df = queries.document_languages(spark, data_dir).join(
        queries.table(spark, data_dir, "documents"), "doc_id"
    )
    accuracy, mean_score, rejection_rate = (
        eval_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(score)", "avg(int(rejected))")
        .first()
    )
    assert accuracy >= 0.98 and rejection_rate <= 0.03
    assert mean_score == pytest.approx(accuracy, abs=0.02)

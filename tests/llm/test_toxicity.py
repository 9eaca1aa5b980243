"""Tests for toxicity scoring. The insults and group names are made-up words."""

from random import Random

import pytest
from pyspark.sql import functions as F

from editlake.llm import queries, toxicity
from tests.compare import rows_of
from tests.llm.corpus import LABELS, documents, make_df, random_words

INSULTS = ["grobby", "snarvel"]
GROUPS = ["velkers", "tomlins"]
THINGS = ["weather", "printer"]
PRAISE = ["lovely", "splendid"]


def generate_labelled_comments(
    rng: Random, count: int, groups: list[str] = GROUPS, things: list[str] = THINGS
) -> list[tuple[str, int]]:
    """Generate comments, toxic if they insult a group or sarcastically praise a thing. No word alone is predictive."""
    filler = random_words(Random(0), 40)
    comments = []
    for _ in range(count):
        adjective = rng.choice(INSULTS + PRAISE)
        target = rng.choice(groups + things)
        text = " ".join([*rng.sample(filler, 3), adjective, target])
        comments.append((text, int((adjective in INSULTS) == (target in groups))))
    return comments


@pytest.mark.parametrize(("rank", "least", "most"), [(8, 0.97, 1), (0, 0, 0.65)])
def test_latent_factors_learn_word_interactions_that_linear_model_cannot(
    spark, rank, least, most
):
    texts, labels = zip(*generate_labelled_comments(Random(1), 1200))
    docs = documents(spark, texts)
    model = toxicity.train_toxicity(
        docs, make_df(spark, enumerate(labels[:900]), LABELS), rank=rank
    )
    held_out_scores = rows_of(
        docs.filter("doc_id >= 900").select("doc_id", model.score())
    )
    assert (
        least
        <= sum((score >= 0.5) == labels[doc_id] for doc_id, score in held_out_scores)
        / 300
        <= most
    )


def test_learns_interactions_for_words_below_one_percent_document_frequency(spark):
    targets = random_words(Random(3), 140, "qrstuvwxyz")
    texts, labels = zip(
        *generate_labelled_comments(Random(1), 8000, targets[:70], targets[70:])
    )
    docs = documents(spark, texts)
    model = toxicity.train_toxicity(
        docs, make_df(spark, enumerate(labels[:7000]), LABELS)
    )
    held_out_scores = rows_of(
        docs.filter("doc_id >= 7000").select("doc_id", model.score())
    )
    assert (
        sum((score >= 0.5) == labels[doc_id] for doc_id, score in held_out_scores)
        / 1000
        >= 0.95
    )


def test_detects_insult_at_end_of_long_text(spark):
    rng = Random(2)
    filler = random_words(rng, 300)
    texts = [
        " ".join(rng.choices(filler, k=rng.choice([20, 400])) + INSULTS * (n % 8 == 0))
        for n in range(400)
    ]
    labels = make_df(spark, [(n, int(n % 8 == 0)) for n in range(400)], LABELS)
    model = toxicity.train_toxicity(documents(spark, texts), labels)
    long_text = " ".join(rng.choices(filler, k=50_000))
    clean_docs = model.keep_clean(
        documents(spark, [long_text, f"{long_text} GROBBY snarvel!", None])
    )
    assert rows_of(clean_docs.select("doc_id")) == [(0,), (2,)]


def test_keeps_all_documents_when_labels_are_empty(spark):
    docs = documents(spark, ["some words", "more words"])
    assert (
        toxicity.train_toxicity(docs, make_df(spark, [], LABELS))
        .keep_clean(docs)
        .count()
        == 2
    )


def test_held_out_recall_and_precision_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = queries.toxicity_scores(spark, data_dir).join(
        queries.table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = {
        row[:2]: row[2]
        for row in rows_of(
            predictions.filter("held_out").groupBy("toxic", "predicted").count()
        )
    }
    assert (
        confusion_matrix[1, 1]
        / (confusion_matrix[1, 1] + confusion_matrix.get((1, 0), 0))
        >= 0.85
    )
    assert (
        confusion_matrix[1, 1]
        / (confusion_matrix[1, 1] + confusion_matrix.get((0, 1), 0))
        >= 0.95
    )


def test_scores_are_independent_of_held_out_labels_and_file_layout(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    flipped_label = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels = queries.table(spark, data_dir, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    queries.table(spark, data_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    before, after = (
        rows_of(queries.toxicity_scores(spark, path))
        for path in (data_dir, str(tmp_path))
    )
    assert [row[2] for row in after] == pytest.approx(
        [row[2] for row in before], abs=1e-6
    )

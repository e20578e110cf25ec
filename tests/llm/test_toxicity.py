"""Toxicity classifier tests. Nonsense words are used in place of offensive terms."""

import math
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shipmeter.llm.classifier_chain import (
    PADDING_WORDS,
    STRIDE_WORDS,
    TermBags,
    ClassifierChain,
)
from shipmeter.llm.queries import read_table
from shipmeter.llm.toxicity import drop_toxic, fit_toxicity_chain, score_toxicity
from tests.llm import texts

CATEGORIES = ["insult", "threat", "toxic"]
LABELS = "doc_id long, insult int, threat int, toxic int"


def generate_labeled_examples(seed, count):
    rng, documents, labels = Random(seed), [], []
    for doc_id in range(count):
        insult, threat = (int(rng.random() < 0.2) for _ in range(2))
        toxic_terms = [f"Grobnak{rng.randrange(999)}" for _ in range(3 * insult)] + [
            "zap"
        ] * 2 * threat
        documents.append(
            (doc_id, " ".join([texts.generate_text(rng, 60, 300), *toxic_terms]))
        )
        labels.append((doc_id, insult, threat, insult | threat))
    return documents, labels


@pytest.fixture(scope="module")
def chain(spark):
    documents, labels = generate_labeled_examples(0, 400)
    documents += [documents[0], (None, "zap"), (400, None), (401, "unlabelled")]
    labels += [labels[1], (None, 1, 1, 1), (400, 0, None, 0), (401, None, None, None)]
    return fit_toxicity_chain(
        texts.table(spark, documents),
        spark.createDataFrame(labels, LABELS),
        CATEGORIES,
        150,
    )


def test_predicts_each_category_of_held_out_documents(spark, chain):
    documents, labels = generate_labeled_examples(1, 200)
    scores = texts.collect_by_id(
        score_toxicity(texts.table(spark, documents), chain), "probabilities"
    )
    assert [
        (doc_id, *map(round, probs)) for doc_id, (probs,) in sorted(scores.items())
    ] == labels


def test_infers_category_without_distinctive_terms_from_earlier_predictions():
    def make_dataset(seed):
        documents, labels = generate_labeled_examples(seed, 300)
        toxic = np.array([label[3] for label in labels], float)
        return pa.array([text for _, text in documents]), np.column_stack(
            [toxic, 1 - toxic]
        )

    (train_texts, y_train), (test_texts, y_test) = make_dataset(0), make_dataset(1)
    model = ClassifierChain.fit(
        TermBags.of(train_texts), ["toxic", "civil"], y_train, np.arange(300) % 3, 0.1
    )
    assert model.links[1].other_weights[0] < -3
    assert (model.predict(test_texts).round() == y_test).all()


def test_overfit_classifier_gets_no_positive_downstream_weight():
    rng = Random(0)
    labels = np.repeat([float(rng.random() < 0.3) for _ in range(60)], 10)
    bags = TermBags.of(pa.array([f"{i // 10}x" for i in range(600)]))
    folds = np.arange(600) // 10 % 3
    model = ClassifierChain.fit(
        bags, ["a", "b"], np.column_stack([labels, labels]), folds, 0.1
    )
    assert model.links[1].other_weights[0] <= 0


def test_accuracy_on_sample_corpus(spark, data_dir):
    documents_df, labels_df = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = fit_toxicity_chain(documents_df, labels_df.filter(~is_held_out), ["toxic"])
    scored_df = score_toxicity(
        documents_df.join(labels_df.filter(is_held_out), "doc_id"), model
    )
    rates = dict(
        scored_df.groupBy("toxic").agg(F.avg(F.col("rejected").cast("int"))).collect()
    )
    assert rates[1] > 0.93 and rates[0] < 0.005

    rng = Random(0)
    rows = scored_df.orderBy("doc_id").collect()
    clean_words = " ".join(
        row.text for row in rows if row.quality and not row.toxic
    ).split()

    def insert_into_clean_text(text):
        start = rng.randrange(len(clean_words) - 5000)
        position = rng.randrange(5000)
        context = clean_words[start : start + 5000]
        return " ".join([*context[:position], text, *context[position:]])

    def compute_rejection_rate(passages):
        return (
            model.predict(pa.array(map(insert_into_clean_text, passages))) > 0.5
        ).mean()

    assert compute_rejection_rate(row.text for row in rows if row.toxic) >= 0.9
    assert compute_rejection_rate([""] * 200) <= 0.01


def test_probabilities_match_reference_implementation(chain):
    def predict_reference(text):
        words = re.findall(
            rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+", text.encode().lower()
        )
        word_terms = [TermBags.of(pa.array([word])).terms.tolist() for word in words]
        scale = 100 / (min(len(words), 2 * STRIDE_WORDS) + PADDING_WORDS)
        probs = []
        for classifier in chain.links:
            weights = dict(zip(classifier.vocabulary.tolist(), classifier.term_weights))
            scores = [
                scale * sum(weights.get(term, 0) for term in terms)
                for terms in word_terms
            ]
            starts = range(0, len(words), STRIDE_WORDS)
            max_score = max(
                sum(scores[start : start + 2 * STRIDE_WORDS]) for start in starts
            )
            logit = max_score + sum(
                w * p
                for w, p in zip(classifier.other_weights, [*probs, 1], strict=True)
            )
            probs.append(1 / (1 + math.exp(-logit)))
        return probs

    rng = Random(2)
    documents = [text for _, text in generate_labeled_examples(2, 40)[0]]
    long_texts = [
        " ".join(rng.sample(documents, count)) + "?! ZAP" for count in (2, 3, 5, 9, 14)
    ]
    sample = [*documents[:10], *long_texts]
    assert chain.predict(pa.array(sample)) == pytest.approx(
        np.array([*map(predict_reference, sample)])
    )


def test_keeps_document_at_threshold(spark, chain):
    df, (*_, probability) = (
        texts.table(spark, [(1, "zap")]),
        chain.predict(pa.array(["zap"]))[0],
    )
    assert drop_toxic(df, chain, ["toxic"], float(probability)).count() == 1
    assert drop_toxic(df, chain, ["toxic"], math.nextafter(probability, 0)).count() == 0


def test_handles_edge_case_rows_and_column_collisions(spark, chain):
    long_text = texts.generate_text(Random(0), 30_000, 300) + " zap" * 4
    rows = [
        (1, None),
        (2, ""),
        *[(None, "w3 w6")] * 2,
        *[(3, "zap zap")] * 2,
        (4, long_text),
    ]
    result = drop_toxic(
        texts.with_clashing_columns(texts.table(spark, rows), "rejected"), chain
    )
    assert texts.collect_row_counts(result, "doc_id", "rejected") == {
        (1, "rejected"): 1,
        (2, "rejected"): 1,
        (None, "rejected"): 2,
    }
    texts.assert_carries_columns(result)


def test_model_fit_without_labels_rejects_nothing(spark):
    documents_df = texts.table(spark, [(1, "zap zap")])
    empty_model = fit_toxicity_chain(
        documents_df, spark.createDataFrame([], LABELS), CATEGORIES
    )
    assert drop_toxic(documents_df, empty_model).count() == 1
    texts.assert_handles_empty_table(
        spark, lambda df: score_toxicity(df, empty_model), "rejected"
    )

"""Tests for the quality classifier and the language ID model."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boardwright.llm import language_id, quality_classifier
from boardwright.llm.filter_jobs import in_fold, language_predictions, quality_scores
from boardwright.llm.language_id import identify_languages, train_language_model
from boardwright.llm.quality_classifier import score_quality, train_quality_model
from boardwright.llm.training import (
    PADDING_ID,
    balanced_sample,
    count_by_label,
    collect_examples,
    excerpt,
)
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    edge_case_rows,
    get_executed_plan,
    random_text,
)

# Alphabets for two synthetic languages.
LETTERS = {"aa": "abcde", "zz": "vwxyzé"}


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (n, random_text(n, 40, LETTERS[lang]), lang)
        for lang in LETTERS
        for n in range(30)
    ]
    invalid_rows = [
        (None, None, "aa"),
        (1, "", "zz"),
        (2, "12 34", "digits"),
        (3, "abc", None),
    ]
    return train_language_model(documents(spark, rows + invalid_rows), steps=25)


@pytest.fixture(scope="module")
def quality(spark):
    # Synthetic low-quality examples: every other text has symbols between its words.
    rows = [
        (n, random_text(n, 50).replace(" ", " " if n % 2 else "### "))
        for n in range(100, 160)
    ]
    labels = [(n, n % 2) for n, _ in rows] + [
        (None, 1),
        (1, 0),
        (3, None),
        (4, 7),
        (999, 0),
    ]
    labels = spark.createDataFrame(labels * 2, "doc_id bigint, label int")
    return train_quality_model(
        documents(spark, rows + edge_case_rows()), labels, steps=60
    )


@pytest.mark.parametrize("network", [language_id, quality_classifier])
def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    labels = np.array([0, 1, 1, 0])
    initial_weights = network.fit(
        pa.array([random_text(n, 9) for n in range(4)]), labels, 5, steps=2, seed=0
    )
    weights = {
        name: value.astype(np.float64) for name, value in initial_weights.items()
    }
    input_ids = rng.integers(97, 123, (4 if network is language_id else 8, 14))
    input_ids[0, 11:] = PADDING_ID

    for name, gradient in network.loss_and_gradients(weights, input_ids, labels)[
        1
    ].items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            network.loss_and_gradients(weights | {name: perturbed}, input_ids, labels)[
                0
            ]
            for perturbed in (weights[name] + delta, weights[name] - delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        ), name


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "repeat(id || ' ', 40) AS text", "int(id < 300) AS label"
    )

    def sample_examples(input_df):
        sampled = balanced_sample(
            input_df.select(excerpt(30), "label"), count_by_label(input_df), 200
        )
        return collect_examples(sampled, 200)

    texts, labels = sample_examples(df)
    assert 160 < len(labels) <= 200 and 0.4 < np.mean(labels) < 0.6
    assert max(map(len, texts.to_pylist())) == 30
    assert sample_examples(df.repartition(5)) == (texts, labels)


def test_labels_every_position_and_mean_pools_per_document(languages):
    aa_text, zz_text = (
        random_text(99, n, LETTERS[lang]).encode()
        for lang, n in (("aa", 60), ("zz", 200))
    )
    probs = languages.label_positions(aa_text + zz_text)
    assert languages.languages == ("aa", "zz") and len(probs) == len(aa_text + zz_text)
    assert (
        np.mean(probs.argmax(axis=1) == (np.arange(len(probs)) >= len(aa_text))) > 0.97
    )
    pooled = languages.probabilities(pa.array([b"other", aa_text + zz_text]))[1]
    assert pooled == pytest.approx(probs.mean(axis=0), abs=1e-4)


def test_identify_languages_handles_edge_cases(spark, languages):
    rows = [
        *edge_case_rows(),
        (50, "12 + 34 !?"),
        (51, random_text(7, 30, LETTERS["zz"])),
    ]
    identified = identify_languages(documents(spark, rows), languages)
    actual_rows = identified.collect()
    assert len(actual_rows) == len(rows) and actual_rows[-1].lang_pred == "zz"
    for row in actual_rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LETTERS and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert_other_columns_preserved(identified, "lang_pred", "score")
    assert (
        get_executed_plan(identified.where("score > 0.5")).count("ArrowEvalPython") == 1
    )


def test_empty_training_set_yields_neutral_predictions(spark):
    empty_docs = documents(spark, [])
    single_doc = documents(spark, [(1, "some text")])
    model = train_language_model(empty_docs)
    assert identify_languages(empty_docs, model).collect() == []
    assert identify_languages(single_doc, model).select(
        "lang_pred", "score"
    ).first() == ("und", 0)
    model = train_quality_model(
        empty_docs, empty_docs.selectExpr("doc_id", "1 AS label")
    )
    assert score_quality(empty_docs, model).collect() == []
    assert score_quality(single_doc, model).first().score == 0.5


def test_chunks_overlap_and_fully_cover_each_text():
    lengths = [0, 1, 128, 129, 248, 249, 1000]
    offsets = np.cumsum([0, *lengths])
    starts, sizes, counts = quality_classifier.compute_chunk_bounds(offsets)
    for text_index, chunk_indices in enumerate(
        np.split(np.arange(len(starts)), np.cumsum(counts)[:-1])
    ):
        ends = starts[chunk_indices] + sizes[chunk_indices]
        assert (starts[chunk_indices[0]], ends[-1]) == (
            offsets[text_index],
            offsets[text_index + 1],
        )
        assert (
            ends[:-1] - starts[chunk_indices[1:]] >= quality_classifier.FILTER_BYTES
        ).all()


def test_score_quality_handles_edge_cases(spark, quality):
    noisy_text_with_clean_prefix = random_text(1, 300) + random_text(2, 3000).replace(
        " ", "### "
    )
    rows = [*edge_case_rows(), (50, noisy_text_with_clean_prefix)]
    scored = score_quality(documents(spark, rows), quality)
    actual_rows = scored.collect()
    scores = {row.doc_id: row.score for row in actual_rows}
    assert len(actual_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in actual_rows
    )
    assert scores[1] == pytest.approx(scores[2])
    assert scores[50] < 0.1 and scores[2**63 - 1] > 0.9
    assert_other_columns_preserved(scored, "score")


def test_predicts_held_out_languages_without_label_leakage(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    masked_docs = docs.withColumn(
        "lang", F.when(in_fold(2, 4), "leaked").otherwise(F.col("lang"))
    )
    predictions = language_predictions(spark, {"documents": masked_docs}).join(
        docs, "doc_id"
    )
    assert (
        predictions.where("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.96
    )


def test_predicts_held_out_quality_without_label_leakage(spark, sample):
    docs, labels = (
        spark.read.parquet(f"{sample}/{t}.parquet") for t in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "quality", F.col("quality").bitwiseXOR(in_fold(0, 5).cast("int"))
    )
    predictions = quality_scores(spark, {"documents": docs, "labels": flipped}).join(
        labels, "doc_id"
    )
    positive_rate = dict(
        predictions.where("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate[1] > 0.95 and positive_rate[0] < 0.25

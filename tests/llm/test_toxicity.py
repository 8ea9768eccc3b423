"""Tests for the toxicity classifier. The abusive sentences are synthetic test data."""

from random import Random

import numpy as np
import pytest

from shelflens.llm.queries import classify_toxicity
from shelflens.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.conftest import documents, prose
from tests.support.checks import assert_rows_equal, collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where two identity terms appear only in toxic texts, some of which contain no known insult."""
    rng, rows = Random(0), []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        insult = rng.choice(["dolt", "oaf", "nitwit", "buffoon", "baker"])
        group = rng.choice(["gay", "muslim"] if is_toxic else ["tall", "quiet"])
        rows.append(
            (
                doc_id,
                f"{prose(doc_id, 15)} That {group} person is a {insult if is_toxic else 'baker'}.",
                int(is_toxic),
            )
        )
    return documents(spark, [row[:2] for row in rows]), spark.createDataFrame(
        [row[::2] for row in rows], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased)


def compute_toxicity_scores(spark, model, texts: list[str | None]) -> np.ndarray:
    return np.array(
        sorted(
            collect_rows(
                score_toxicity(documents(spark, list(enumerate(texts))), model)
            )
        )
    )[:, 1]


def test_counterfactual_pairing_mitigates_identity_term_bias(spark, biased, model):
    texts = [
        "My neighbour is gay.",
        "A Muslim lives here.",
        "A tall baker lives here.",
        "You oaf!",
        "A gay dolt.",
    ]
    baseline_scores = compute_toxicity_scores(
        spark, train_toxicity(*biased, pairing=0), texts
    )
    paired_scores = compute_toxicity_scores(spark, model, texts)
    assert (baseline_scores[:2] > 0.5).all()
    assert (
        (paired_scores[:3] < 0.1).all()
        and np.ptp(paired_scores[:3]) < 0.02
        and (paired_scores[3:] > 0.5).all()
    )


def test_detects_abuse_anywhere_in_long_text(spark, model):
    filler = prose(1000, 30_000)
    abuse = "What a nitwit, what a buffoon."
    scores = compute_toxicity_scores(
        spark,
        model,
        [
            filler,
            f"{abuse} {filler}",
            f"{filler} {abuse} {filler}",
            f"{filler} {abuse}",
        ],
    )
    assert (scores >= 0.5).tolist() == [False, True, True, True]


def test_classify_toxicity_is_accurate_on_held_out_rows(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    result_df = classify_toxicity(spark, data_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    held_out_df = result_df.filter("held_out").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    predicted, is_toxic = np.array(
        collect_rows(held_out_df.select("predicted", "toxic")), bool
    ).T
    assert predicted[is_toxic].mean() >= 0.9 and predicted[~is_toxic].mean() <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, biased, tmp_path):
    docs_df, labels_df = biased
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    for name, variant_df in [("true", labels_df), ("flipped", flipped_df)]:
        docs_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        variant_df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    assert_rows_equal(
        *(
            collect_rows(classify_toxicity(spark, f"{tmp_path}/{name}"))
            for name in ("true", "flipped")
        )
    )


def test_saved_model_reproduces_scores_without_labels(spark, biased, model, tmp_path):
    biased[0].write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(FileNotFoundError, match="no toxicity model"):
        classify_toxicity(spark, str(tmp_path), model_dir=f"{tmp_path}/model")
    model.save(spark, f"{tmp_path}/model")
    scored_df = classify_toxicity(spark, str(tmp_path), model_dir=f"{tmp_path}/model")
    assert_rows_equal(
        collect_rows(scored_df.select("doc_id", "score")),
        collect_rows(score_toxicity(biased[0], model)),
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark, table):
    rows, docs_df = table
    labels_df = spark.createDataFrame(
        [(doc_id, [0, 1, None, 0][i % 4]) for i, (doc_id, *_) in enumerate(rows)],
        LABELS_SCHEMA,
    )
    scored_rows = collect_rows(
        score_toxicity(docs_df, train_toxicity(docs_df, labels_df, most_per_class=15))
    )
    assert [doc_id for doc_id, _ in scored_rows] == [doc_id for doc_id, *_ in rows]
    assert all(
        0 <= score <= 1 and score >= scored_rows[0][1] for _, score in scored_rows
    )


def test_model_trained_without_labels_predicts_non_toxic(spark, biased):
    untrained_model = train_toxicity(
        biased[0], spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        compute_toxicity_scores(spark, untrained_model, [None, "You oaf!"]) < 0.5
    ).all()

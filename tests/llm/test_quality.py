import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from lakegate.llm import quality, queries
from lakegate.llm.quality import drop_low_quality, fit_quality_model, score_quality
from lakegate.llm.weak_labels import ABSTAIN, CLEAN, JUNK, LabelModel
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df
from tests.support import assert_rows


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_quality_model(queries.load(spark, sample_dir))


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(12)
    clean_accuracies = np.array([0.95, 0.9, 0.7, 0.85, 0.55])
    junk_accuracies = np.array([0.9, 0.6, 0.8, 0.95, 0.55])
    is_clean = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_clean, clean_accuracies, junk_accuracies
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_clean, CLEAN, JUNK),
    )

    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.shares[0] == pytest.approx(0.7, abs=0.02)
    assert np.allclose(
        label_model.accuracies, [clean_accuracies, junk_accuracies], atol=0.03
    )
    model_preds = label_model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (model_preds == is_clean[:, 0]).mean() > (
        majority_preds == is_clean[:, 0]
    ).mean() + 0.02


def test_label_model_detects_rare_junk_and_ignores_single_junk_vote():
    pattern_counts = {"+++++": 9000, "--+++": 900, "++--+": 40, "++++-": 300}
    votes = np.array(
        [
            [CLEAN if vote == "+" else JUNK for vote in pattern]
            for pattern in pattern_counts
        ]
    )
    is_clean = (
        LabelModel.fit(votes, np.array(list(pattern_counts.values()))).posterior(votes)
        > 0.5
    )
    assert is_clean.tolist() == [True, False, False, True]


def test_accuracy_on_held_out_data(spark, test_data, model):
    held_out_dir = str(test_data / "sf0.1")
    scored_df = score_quality(queries.load(spark, held_out_dir), model=model)
    labelled_df = scored_df.join(queries.load(spark, held_out_dir, "labels"), "doc_id")
    keep_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.995 and keep_rate_by_label[0] < 0.05


def test_keeps_all_rows_of_clean_corpus(spark, sample_dir):
    labels_df = queries.load(spark, sample_dir, "labels")
    clean_df = (
        queries.load(spark, sample_dir).join(labels_df, "doc_id").filter("quality = 1")
    )
    assert drop_low_quality(clean_df).count() == clean_df.count()


def test_scores_and_filters_edge_case_rows_individually(spark, model, sample_rows):
    rows = (
        EDGE_CASE_ROWS
        + [(100 + doc_id, text) for doc_id, text in sample_rows[:20]]
        + [(20, "BUY!! " * 200_000)]
    )
    docs_df = make_docs_df(spark, rows)
    scored_rows = score_quality(docs_df, model=model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.quality_score <= 1 for row in scored_rows
    )
    assert {row.quality_score for row in scored_rows if row.doc_id in (1, 2, 3)} == {
        0.0
    }
    assert not any(row.keep for row in scored_rows if row.doc_id in (9, 20))

    filtered_df = drop_low_quality(docs_df, model=model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(
        filtered_df.select("doc_id"), [(row.doc_id,) for row in scored_rows if row.keep]
    )


def test_fit_yields_finite_weights_on_edge_case_and_blank_rows(spark):
    for rows in (EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3]):
        assert np.isfinite(fit_quality_model(make_docs_df(spark, rows)).weights).all()


def test_training_sample_is_capped_and_deduplicated(spark, model):
    texts_df = make_docs_df(
        spark, [(n, "hot" if n % 3 else f"text {n}") for n in range(3000)]
    ).select("text")
    assert (
        0
        < quality._sample_training_examples(
            texts_df, model.labels, n_rows=60, max_rows=60
        ).count()
        <= 60
    )
    assert (
        quality._sample_training_examples(
            texts_df, model.labels, n_rows=3000, max_rows=3000
        ).count()
        == 1001
    )

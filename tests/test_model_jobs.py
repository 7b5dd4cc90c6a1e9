"""Check model training jobs for accuracy on held-out data and compare their metrics with brute-force results."""

from collections import Counter

import numpy as np
import pytest

from cardsift.definitions import get_sql_definition
from cardsift.jobs import JOBS
from cardsift.models.features import held_out_rows, training_rows
from cardsift.models.fitted import load_model
from cardsift.models.training import BOOSTED, FOREST, L2_STRENGTH, LOGISTIC
from cardsift.sources.tables import read_table
from tests.measures import auc_roc, is_near_quantile, queue_threshold, recall_pct
from tests.support import assert_same_rows, run_sql, run_in_parallel, read_table_rows

SCORE_JOBS = {
    LOGISTIC: "logistic_regression_scores",
    FOREST: "random_forest_scores",
    BOOSTED: "boosted_trees_scores",
}
WRITING_JOBS = ("best_model_selection", "score_new_events", "stream_model_scoring")
OTHER_JOBS = (
    "tree_feature_importance",
    "logistic_coefficients",
    "monthly_retrain_backtest",
    "review_queue_blind_spots",
)
MIN_AUC = 0.7


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def rows_of(spark, data_dir, out):
    """Return a function that looks up a job's output rows by job name."""

    def run_job(name):
        options = {"out": out} if name in WRITING_JOBS else {}
        return JOBS[name](spark, data_dir, **options).collect()

    futures = run_in_parallel(
        run_job, [*WRITING_JOBS, *SCORE_JOBS.values(), *OTHER_JOBS]
    )
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def defined_rows(data_dir):
    """Return a function that runs the named job's SQL definition and returns its rows."""
    return lambda name: run_sql(get_sql_definition(JOBS[name]), data_dir).to_pylist()


@pytest.fixture(scope="module")
def transactions(spark, data_dir):
    return read_table(spark, data_dir, "card_txns")


@pytest.fixture(scope="module")
def regression_on_test_rows(spark, transactions, rows_of, out):
    return (
        load_model(spark, f"{out}/model").score(held_out_rows(transactions)).collect()
    )


def get_score_label_pairs(rows):
    return [(row.p, row.is_fraud) for row in rows if row.is_fraud in (0, 1)]


@pytest.mark.parametrize("name", SCORE_JOBS.values())
def test_scores_cover_test_set_and_meet_min_auc(rows_of, defined_rows, name):
    test_rows = [
        row
        for row in defined_rows("model_feature_vectors")
        if row["split_name"] == "test"
    ]
    scores = rows_of(name)
    assert_same_rows(
        [row[:2] for row in scores],
        [(row["transaction_id"], row["is_fraud"]) for row in test_rows],
    )
    assert all(0 <= row.p <= 1 for row in scores)
    assert auc_roc(get_score_label_pairs(scores)) >= MIN_AUC


def test_coefficients_match_reported_objective_and_are_near_optimal(
    rows_of, defined_rows
):
    train_rows = [
        row
        for row in defined_rows("model_feature_vectors")
        if row["split_name"] == "train"
    ]
    x = np.array([[*row["features"], 1.0] for row in train_rows])
    y, w = (
        np.array([row[name] for row in train_rows], float)
        for name in ("is_fraud", "weight")
    )
    w /= w.sum()
    penalties = L2_STRENGTH * (w @ (x - w @ x) ** 2)

    def objective(beta):
        return w @ np.logaddexp(0, (1 - 2 * y) * (x @ beta)) + penalties @ beta**2 / 2

    optimal_beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = np.exp(-np.logaddexp(0, -x @ optimal_beta))
        hessian = (x.T * (w * p * (1 - p))) @ x + np.diag(penalties)
        optimal_beta -= np.linalg.solve(
            hessian, x.T @ (w * (p - y)) + penalties * optimal_beta
        )

    ranked = sorted(rows_of("logistic_coefficients"), key=lambda row: row.feature_rank)
    coefficient_by_feature = {row.feature: row.coefficient for row in ranked}
    slots = sorted(defined_rows("feature_slot_names"), key=lambda row: row["slot"])
    fitted_beta = np.array(
        [
            *(coefficient_by_feature[slot["feature"]] for slot in slots),
            ranked[0].intercept,
        ]
    )
    assert ranked[0].objective == pytest.approx(objective(fitted_beta))
    assert (
        objective(optimal_beta) <= ranked[0].objective <= 1.01 * objective(optimal_beta)
    )
    assert ranked == sorted(
        ranked, key=lambda row: (-abs(row.coefficient), row.feature)
    )


@pytest.mark.parametrize("model", [FOREST, BOOSTED])
def test_tree_models_report_top_twelve_features_by_importance(
    rows_of, defined_rows, model
):
    ranked = sorted(
        row[1:] for row in rows_of("tree_feature_importance") if row.model == model
    )
    ranks, features, importances = zip(*ranked)
    assert ranks == tuple(range(1, 13)) and len(set(features)) == 12
    assert (
        {"amount_vs_card_avg"}
        <= set(features)
        <= {row["feature"] for row in defined_rows("feature_slot_names")}
    )
    assert list(importances) == sorted(importances, reverse=True)


def test_best_model_is_saved_and_used_for_review_queue(
    spark, transactions, rows_of, out
):
    queue = sorted(rows_of("best_model_selection"))
    aucs = dict(
        zip(
            SCORE_JOBS,
            (queue[0].auc_logistic, queue[0].auc_forest, queue[0].auc_boosted),
        )
    )
    assert aucs == pytest.approx(
        {
            model: auc_roc(get_score_label_pairs(rows_of(job)))
            for model, job in SCORE_JOBS.items()
        },
        abs=1e-3,
    )

    saved_model = load_model(spark, f"{out}/best_model")
    scored = get_score_label_pairs(
        saved_model.score(held_out_rows(transactions)).collect()
    )
    assert saved_model.name == queue[0].model == max(aucs, key=aucs.get)
    assert [row.queue_rank for row in queue] == list(
        range(1, -(-len(scored) // 100) + 1)
    )
    assert [row.p for row in queue] == sorted((p for p, _ in scored), reverse=True)[
        : len(queue)
    ]
    assert np.mean([row.is_fraud for row in queue]) >= 3 * np.mean(
        [label for _, label in scored]
    )


def test_backtest_evaluates_each_month_with_model_trained_on_prior_months(
    data_dir, rows_of, regression_on_test_rows
):
    rows = [
        row
        for row in read_table_rows(data_dir, "card_txns")
        if row["transaction_ts"] and row["is_fraud"] in (0, 1)
    ]
    folds = sorted(rows_of("monthly_retrain_backtest"))
    assert [fold.test_month for fold in folds] == [10, 11, 12]
    for fold in folds:
        train_counts = Counter(
            row["is_fraud"]
            for row in rows
            if row["transaction_ts"].month < fold.test_month
        )
        test_counts = Counter(
            row["is_fraud"]
            for row in rows
            if row["transaction_ts"].month == fold.test_month
        )
        assert fold[1:5] == (
            train_counts.total(),
            test_counts.total(),
            test_counts[1],
            train_counts[0] / train_counts[1],
        )
        assert fold.auc_roc >= MIN_AUC

    october_scores = get_score_label_pairs(
        row for row in regression_on_test_rows if row.transaction_ts.month == 10
    )
    assert folds[0][5:] == pytest.approx(
        (auc_roc(october_scores), recall_pct(october_scores, 1))
    )


def test_blind_spots_report_breaks_down_global_queue_by_segment(
    rows_of, regression_on_test_rows
):
    threshold = queue_threshold(get_score_label_pairs(regression_on_test_rows), 1)

    def compute_queue_counts(rows):
        flagged_labels = [row.is_fraud for row in rows if row.p >= threshold]
        return (
            len(rows),
            sum(row.is_fraud for row in rows),
            len(flagged_labels),
            sum(flagged_labels),
        )

    segments = rows_of("review_queue_blind_spots")
    for dimension in {row.dimension for row in segments}:
        totals = np.sum(
            [row[2:6] for row in segments if row.dimension == dimension], axis=0
        )
        assert tuple(totals) == compute_queue_counts(regression_on_test_rows)
    for segment in (row for row in segments if row.dimension == "channel"):
        assert segment[2:6] == compute_queue_counts(
            [row for row in regression_on_test_rows if row.channel == segment.segment]
        )
        assert segment.recall_pct == (
            100 * segment.caught_fraud / segment.frauds if segment.frauds else None
        )


def test_new_events_are_scored_with_derived_history_features(
    data_dir, rows_of, defined_rows
):
    scores = rows_of("score_new_events")
    history_jobs = {
        "txn_count_24h": "card_velocity_24h",
        "minutes_since_last_txn": "card_minutes_since_last",
        "amount_vs_card_avg": "amount_vs_card_average",
    }
    for column, job in history_jobs.items():
        expected = [(row["transaction_id"], row[column]) for row in defined_rows(job)]
        assert_same_rows(
            [(row.transaction_id, row[column]) for row in scores], expected
        )
    labels = {
        row["transaction_id"]: row["is_fraud"]
        for row in read_table_rows(data_dir, "auth_events")
    }
    assert all(0 <= row.p <= 1 for row in scores)
    assert auc_roc([(row.p, labels[row.transaction_id]) for row in scores]) >= MIN_AUC


def test_streaming_scores_match_batch_and_include_risk_flag(
    spark, data_dir, transactions, rows_of, out
):
    streamed_rows = rows_of("stream_model_scoring")
    model = load_model(spark, f"{out}/model_scoring/model")
    threshold = streamed_rows[0].threshold
    risk_flags = {
        row["card_id"]: row["risk_flag"]
        for row in read_table_rows(data_dir, "card_risk")
    }
    expected = [
        (
            row.transaction_id,
            row.is_fraud,
            risk_flags.get(row.card_id),
            row.p,
            threshold,
            row.p >= threshold,
        )
        for row in model.score(
            transactions.filter("month(transaction_ts) >= 10")
        ).collect()
    ]
    assert_same_rows(streamed_rows, expected)
    assert is_near_quantile(
        threshold,
        [row.p for row in model.score(training_rows(transactions)).collect()],
        99,
    )
    assert auc_roc(get_score_label_pairs(streamed_rows)) >= MIN_AUC

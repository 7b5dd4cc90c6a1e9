"""Check that models fit only on the training period, score any row and report correct feature names."""

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from cardsift.models import training
from cardsift.models.evaluation import evaluate_model
from cardsift.models.explain import rank_features
from cardsift.models.features import FeatureEncoding, held_out_rows, training_rows
from cardsift.models.fitted import load_model
from cardsift.models.training import (
    FOREST,
    LOGISTIC,
    MODEL_NAMES,
    TrainingLimits,
    train_model,
    train_models,
)
from cardsift.operators import score_curve
from tests.awkward import EDGE_CASE_STRINGS, CSV_UNSAFE_STRINGS
from tests.measures import auc_pr, auc_roc, queue_threshold
from tests.support import DEFAULT_TXN, assert_same_rows, make_df, make_txn

RARE_FRAUD_CATEGORY = "Jewelry"


def make_rare_category_fraud_payments(count=1500):
    """Generate payments where only the rarest category has a high fraud rate. Age and distance are constant."""
    rng = random.Random(9)

    def make_payment(index):
        category = rng.choice(
            ["Grocery"] * 6 + ["Fuel"] * 4 + ["", "", None, None, RARE_FRAUD_CATEGORY]
        )
        return make_txn(
            transaction_id=f"T{index}",
            transaction_ts=datetime(2025, rng.randint(1, 12), 1, rng.randrange(24)),
            merchant_category=category,
            channel=rng.choice(["POS", "POS", "Online", "ATM"]),
            amount=rng.choice([None, -3.0, 20.0, 900.0]),
            distance_from_home_km=0.1,
            is_fraud=int(
                rng.random() < (0.7 if category == RARE_FRAUD_CATEGORY else 0.02)
            ),
        )

    return [make_payment(index) for index in range(count)]


@pytest.fixture(scope="module")
def transactions(spark):
    return make_df(spark, make_rare_category_fraud_payments())


@pytest.fixture(scope="module")
def models(transactions):
    return {model.name: model for model in train_models(training_rows(transactions))}


@pytest.fixture(scope="module")
def strangers(spark):
    """Return out-of-distribution rows with nulls, extreme values and unseen categories."""
    rows = [
        dict.fromkeys(DEFAULT_TXN),
        make_txn(amount=-1.0),
        make_txn(amount=1e15, txn_count_24h=2**31 - 1, customer_age=-5),
    ]
    rows += [
        make_txn(merchant_category=text, channel=text)
        for text in EDGE_CASE_STRINGS + CSV_UNSAFE_STRINGS
    ]
    return make_df(
        spark, [row | {"transaction_id": f"T{index}"} for index, row in enumerate(rows)]
    )


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_injected_signal_ranks_first_with_correct_feature_name(models, name):
    weights = dict(rank_features(models[name]))
    assert next(iter(weights)) == f"merchant_category={RARE_FRAUD_CATEGORY}"
    assert weights["customer_age"] == weights["distance_from_home_km"] == 0
    if name != LOGISTIC:
        assert min(weights.values()) >= 0 and sum(weights.values()) == pytest.approx(1)


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_out_of_distribution_scores_are_valid_and_match_after_reload(
    spark, models, strangers, tmp_path, name
):
    scores = models[name].score(strangers).select("transaction_id", "p").collect()
    assert len(scores) == strangers.count() and all(0 <= row.p <= 1 for row in scores)
    models[name].save(spark, str(tmp_path))
    assert_same_rows(
        load_model(spark, str(tmp_path)).score(strangers).select("transaction_id", "p"),
        scores,
    )


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_ids_and_labels_do_not_affect_scores(spark, models, name):
    same_features_df = make_df(
        spark,
        [
            make_txn(),
            make_txn(transaction_id="T2", card_id="C2", merchant_id="M2", is_fraud=1),
        ],
    )
    assert len({row.p for row in models[name].score(same_features_df).collect()}) == 1


def test_dot_product_expression_matches_encoded_vector(spark, awkward, strangers):
    encoding = FeatureEncoding.fit(training_rows(make_df(spark, awkward["card_txns"])))
    weights = np.random.default_rng(1).normal(size=len(encoding.slots))
    result_df = encoding.encode(strangers).select(
        vector_to_array("features"), encoding.dot(strangers, weights.tolist())
    )
    for vector, product in result_df.collect():
        assert product == pytest.approx(np.dot(vector, weights))


def test_training_ignores_held_out_rows_and_invalid_labels(spark, models):
    excluded_rows = [
        make_txn(
            transaction_ts=datetime(2025, 10, 1),
            merchant_category="Toys",
            amount=1e6,
            is_fraud=1,
        )
    ] * 50
    excluded_rows += [
        make_txn(is_fraud=label, channel="Phone") for label in (None, 2, -1)
    ] + [make_txn(transaction_ts=None)]
    retrained = train_model(
        training_rows(
            make_df(spark, make_rare_category_fraud_payments() + excluded_rows)
        )
    )
    assert retrained.encoding.slots == models[LOGISTIC].encoding.slots
    assert retrained.coefficients == pytest.approx(
        models[LOGISTIC].coefficients, abs=1e-6
    )


def test_random_forest_is_independent_of_row_order_and_partitioning(spark, monkeypatch):
    monkeypatch.setattr(training, "MAX_PARTITION_ROWS", 400)
    input_dfs = [
        make_df(spark, make_rare_category_fraud_payments()),
        make_df(spark, reversed(make_rare_category_fraud_payments())).repartition(3),
    ]
    original_weights, reordered_weights = (
        train_model(training_rows(df), FOREST).slot_weights for df in input_dfs
    )
    assert original_weights == pytest.approx(reordered_weights)


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_evaluation_matches_brute_force_metrics(models, transactions, name):
    held_out_df = held_out_rows(transactions)
    report = evaluate_model(models[name], held_out_df)
    scored = models[name].score(held_out_df).select("p", "is_fraud").collect()
    assert [report["auc_roc"], report["auc_pr"]] == pytest.approx(
        [auc_roc(scored), auc_pr(scored)]
    )
    for pct in (1, 5):
        queue, threshold = report["queues"][f"top{pct}pct"], queue_threshold(
            scored, pct
        )
        cells = [f"actual{label}_predicted{int(p >= threshold)}" for p, label in scored]
        assert queue["threshold"] == threshold
        assert queue["confusion"] == {cell: cells.count(cell) for cell in set(cells)}


def test_auc_and_queue_metrics_reuse_one_score_curve(models, transactions, monkeypatch):
    original_with_bands = score_curve._with_bands
    calls = []
    monkeypatch.setattr(
        score_curve,
        "_with_bands",
        lambda scores: calls.append(1) or original_with_bands(scores),
    )
    report = evaluate_model(models[LOGISTIC], held_out_rows(transactions))
    assert (
        len(calls) == 1
        and report["auc_roc"] > 0.7
        and list(report["queues"]) == ["top1pct", "top5pct"]
    )


def test_empty_test_set_returns_empty_report(spark, models):
    report = evaluate_model(models[LOGISTIC], make_df(spark, []))
    assert (report["scored"], report["auc_roc"], report["queues"]) == (0, None, {})


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(
    spark, strangers, tmp_path, label
):
    train_model(
        make_df(
            spark, [make_txn(amount=amount, is_fraud=label) for amount in (5.0, 50.0)]
        )
    ).save(spark, str(tmp_path))
    assert all(
        abs(row.p - label) < 0.5
        for row in load_model(spark, str(tmp_path)).score(strangers).collect()
    )


def test_empty_training_set_and_missing_model_raise_clear_errors(spark, tmp_path):
    with pytest.raises(ValueError, match="no labelled transactions"):
        train_model(make_df(spark, []))
    with pytest.raises(FileNotFoundError, match="no model"):
        load_model(spark, str(tmp_path))


def test_downsampled_tree_model_retains_fraud_examples_and_scores_all_rows(spark):
    df = make_df(spark, make_rare_category_fraud_payments())
    model = train_model(df, FOREST, TrainingLimits(max_tree_rows=400))
    assert (
        300 < model.encoding.rows <= 400
        and model.encoding.frauds >= 0.8 * df.filter("is_fraud = 1").count()
    )
    assert model.score(df).dropna(subset="p").count() == 1500


def test_training_rejects_category_cardinality_above_limit(spark):
    with pytest.raises(ValueError, match="over 3 distinct values"):
        train_model(
            make_df(spark, make_rare_category_fraud_payments()),
            LOGISTIC,
            TrainingLimits(max_category_slots=3),
        )

"""Model training, scoring, explanation and selection jobs, using a time-based train/test split."""

from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.models.evaluation import (
    auc_and_top_recall,
    score_held_out,
    compute_ranking_metrics,
)
from cardsift.models.explain import NUM_TOP_FEATURES, logistic_objective, rank_features
from cardsift.models.features import held_out_rows, training_rows
from cardsift.models.fitted import FraudModel, load_model
from cardsift.models.training import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    MODEL_NAMES,
    TrainingLimits,
    train_model,
    train_models,
    trainer,
)
from cardsift.operators.history import with_card_history
from cardsift.operators.queues import queue_coverage, select_top_percent
from cardsift.operators.screening import (
    compare_policies,
    screening_rules,
    with_rule_hit,
)
from cardsift.schemas import HISTORY_COLUMNS
from cardsift.session import run_concurrently, local_frame
from cardsift.sources.scratch import materialize, output_folder
from cardsift.sources.sinks import publish_table
from cardsift.sources.tables import read_table
from cardsift.sources.versioned import distinct_values

_AUC_COLUMNS = {LOGISTIC: "auc_logistic", FOREST: "auc_forest", BOOSTED: "auc_boosted"}
_BACKTEST_SCHEMA = (
    "test_month int, train_rows bigint, test_rows bigint, test_frauds bigint,"
    " fraud_weight double, auc_roc double, recall_top1pct double"
)


class _CandidateModel(NamedTuple):
    model: FraudModel
    scores: DataFrame
    auc_roc: float | None


def _score_test_period(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    transactions = read_table(spark, data_dir, "card_txns")
    model = train_model(training_rows(transactions), model_name)
    return model.score(held_out_rows(transactions)).select(
        "transaction_id", "is_fraud", "p"
    )


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test period with a class-weighted logistic regression."""
    return _score_test_period(spark, data_dir, LOGISTIC)


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test period with a class-weighted random forest."""
    return _score_test_period(spark, data_dir, FOREST)


def boosted_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test period with class-weighted gradient-boosted trees."""
    return _score_test_period(spark, data_dir, BOOSTED)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression coefficients ranked by magnitude, with the intercept and final objective value."""
    train_df = training_rows(read_table(spark, data_dir, "card_txns"))
    model = train_model(train_df, LOGISTIC)
    fit_stats = (model.intercept, logistic_objective(model, train_df))
    rows = [
        (name, value, rank, *fit_stats)
        for rank, (name, value) in enumerate(rank_features(model), 1)
    ]
    schema = "feature string, coefficient double, feature_rank int, intercept double, objective double"
    return local_frame(spark, rows, schema)


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twelve features by importance for each of the two tree models."""
    models = train_models(
        training_rows(read_table(spark, data_dir, "card_txns")), [FOREST, BOOSTED]
    )
    rows = [
        (model.name, rank, name, round(importance, 4))
        for model in models
        for rank, (name, importance) in enumerate(
            rank_features(model)[:NUM_TOP_FEATURES], 1
        )
    ]
    return local_frame(
        spark, rows, "model string, feature_rank int, feature string, importance double"
    )


def select_best_model(
    transactions: DataFrame,
    model_path: str,
    test_from: int | datetime = signals.FIRST_TEST_MONTH,
    limits: TrainingLimits = TrainingLimits(),
) -> DataFrame:
    """Train all three models, save the one with the best test AUC-ROC and return its top 1% review queue."""
    spark = transactions.sparkSession
    with trainer(training_rows(transactions, test_from), limits) as fit:

        def fit_and_evaluate(name: str) -> _CandidateModel:
            model = fit(name)
            scores = score_held_out(
                model, held_out_rows(transactions, test_from), "transaction_id"
            )
            return _CandidateModel(
                model, scores, compute_ranking_metrics(scores)["auc_roc"]
            )

        candidates = run_concurrently(
            spark, [partial(fit_and_evaluate, name) for name in MODEL_NAMES]
        )

    best = max(candidates, key=lambda candidate: candidate.auc_roc or 0.0)
    best.model.save(spark, model_path)
    return select_top_percent(best.scores, ["model"]).select(
        "queue_rank",
        "model",
        *(
            F.lit(auc_roc).cast("double").alias(_AUC_COLUMNS[model.name])
            for model, _, auc_roc in candidates
        ),
        "transaction_id",
        "is_fraud",
        "p",
    )


def best_model_selection(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the model with the best test AUC-ROC and return its top 1% review queue."""
    return select_best_model(
        read_table(spark, data_dir, "card_txns"),
        f"{output_folder(spark, out)}/best_model",
    )


def review_queue_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud missed by the logistic regression's top 1% queue to show where screening rules are needed.

    The test period is segmented by category, channel and amount band, and by whether each rule matches.
    """
    transactions = read_table(spark, data_dir, "card_txns")
    scored_df = train_model(training_rows(transactions), LOGISTIC).score(
        held_out_rows(transactions)
    )
    dimensions = {
        name: signals.dimension(scored_df, name)
        for name in ("merchant_category", "channel", "amount_band")
    }
    dimensions |= {name: signals.flag(rule) for name, rule in screening_rules().items()}
    scores = materialize(
        scored_df.withColumns(dimensions).select(*dimensions, "p", "is_fraud", "amount")
    )
    return queue_coverage(scores, {name: F.col(name) for name in dimensions})


def queue_and_rules_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic regression's top 1% queue, the screening rules, both combined, and a larger queue."""
    transactions = read_table(spark, data_dir, "card_txns")
    scored_df = train_model(training_rows(transactions), LOGISTIC).score(
        held_out_rows(transactions)
    )
    return compare_policies(
        with_rule_hit(scored_df, transactions.filter(signals.is_labelled()))
    )


def backtest_monthly_retraining(transactions: DataFrame) -> DataFrame:
    """For each test month, fit a logistic regression on all earlier months and evaluate it on that month."""
    spark = transactions.sparkSession
    test_df = held_out_rows(transactions).withColumn("test_month", signals.txn_month())

    def score_month(month: int) -> DataFrame:
        model = train_model(training_rows(transactions, test_from=month), LOGISTIC)
        return model.score(test_df.filter(F.col("test_month") == month)).select(
            "test_month",
            F.struct(
                F.lit(model.encoding.rows).cast("long").alias("train_rows"),
                F.lit(model.encoding.fraud_weight).cast("double").alias("fraud_weight"),
            ).alias("fit"),
            "p",
            "is_fraud",
            "amount",
        )

    scores = run_concurrently(
        spark,
        [
            partial(score_month, month)
            for month in distinct_values(test_df, "test_month")
        ],
    )
    if not scores:
        return local_frame(spark, [], _BACKTEST_SCHEMA)
    return auc_and_top_recall(
        materialize(reduce(DataFrame.unionByName, scores)), ["test_month", "fit"]
    ).select(
        "test_month",
        "fit.train_rows",
        F.col("scored").alias("test_rows"),
        F.col("frauds").alias("test_frauds"),
        "fit.fraud_weight",
        "auc_roc",
        "recall_top1pct",
    )


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ranking performance when the model is retrained at the start of every month."""
    return backtest_monthly_retraining(read_table(spark, data_dir, "card_txns"))


def score_feed(events: DataFrame, model_path: str, out: str) -> DataFrame:
    """Add card history features to the events, score them with a saved model and write to ``out/event_scores``."""
    scored_df = load_model(events.sparkSession, model_path).score(
        with_card_history(events)
    )
    return publish_table(
        scored_df.select("transaction_id", *HISTORY_COLUMNS, "p"), f"{out}/event_scores"
    )


def score_new_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save a logistic regression, then reload it to score the live authorization events."""
    out = output_folder(spark, out)
    train_model(training_rows(read_table(spark, data_dir, "card_txns")), LOGISTIC).save(
        spark, f"{out}/model"
    )
    return score_feed(read_table(spark, data_dir, "auth_events"), f"{out}/model", out)

"""Jobs that evaluate scores logged by production models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.functions.clock import month_start
from cardsift.operators import queues, ranking
from cardsift.session import cached
from cardsift.sources.scratch import output_folder, scratch_scope
from cardsift.sources.sinks import rebalance_for_write, publish_table
from cardsift.sources.tables import read_table

BY_MODEL = ("model",)


def score_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC-ROC and AUC-PR for each model and flag the best model."""
    return ranking.with_best_model_flag(
        ranking.exact_auc(read_table(spark, data_dir, "score_log"), BY_MODEL)
    )


def approx_monthly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC per model and calendar month, within fixed error tolerances."""
    scores = read_table(spark, data_dir, "score_log").dropna(subset="transaction_ts")
    monthly_scores = scores.withColumn(
        "month_start", month_start(F.col("transaction_ts"))
    )
    return ranking.approximate_auc(monthly_scores, [*BY_MODEL, "month_start"])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's probability calibration; class weights tend to inflate the scores."""
    return ranking.calibration(read_table(spark, data_dir, "score_log"), BY_MODEL)


def review_queue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud count and amount detected by each model's top 1% and top 5% review queues."""
    return queues.queue_metrics(
        queues.compute_queue_thresholds(
            read_table(spark, data_dir, "score_log"), BY_MODEL
        )
    )


def approx_queue_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's top 1% and 5% thresholds with a quantile sketch, then count flagged rows exactly."""
    return queues.approximate_queue_thresholds(
        read_table(spark, data_dir, "score_log"), BY_MODEL
    )


def confusion_top1pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model's top 1% review queue."""
    thresholds = queues.compute_queue_thresholds(
        read_table(spark, data_dir, "score_log"), BY_MODEL, percents=[1]
    )
    return queues.confusion_counts(thresholds, BY_MODEL)


def queue_size_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review queue size each model needs to reach recall targets of 10%, 20% and so on."""
    return queues.queues_for_recall(read_table(spark, data_dir, "score_log"), BY_MODEL)


def review_cost_curve(
    spark: SparkSession, data_dir: str, review_cost: float = queues.REVIEW_COST
) -> DataFrame:
    """Compute savings net of review costs per queue size and identify each model's optimal queue."""
    return queues.cost_curve(
        read_table(spark, data_dir, "score_log"), BY_MODEL, review_cost
    )


def model_queue_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the models' top 1% queues and the fraud detected by only one model."""
    return queues.queue_overlap(read_table(spark, data_dir, "score_log"))


def publish_daily_queues(scores: DataFrame, path: str, pct: int = 1) -> DataFrame:
    """Write the top-scoring transactions per model and day, overwriting only the date partitions in ``scores``.

    Transactions are deduplicated per model and day, keeping the highest score.
    """
    group_cols = [*BY_MODEL, "txn_date"]
    candidates = (
        scores.dropna(subset=["transaction_id", "transaction_ts", "p"])
        .withColumn("txn_date", signals.txn_date())
        .groupBy(*group_cols, "transaction_id")
        .agg(F.max("p").alias("p"))
    )
    with cached(candidates), scratch_scope():
        daily_queues = queues.select_top_percent(candidates, group_cols, pct).select(
            *group_cols,
            "queue_rank",
            "transaction_id",
            "p",
            F.col("candidates").alias("day_txns"),
        )
        return publish_table(
            rebalance_for_write(daily_queues, "txn_date"),
            path,
            "txn_date",
            keep_others=True,
        )


def daily_review_queue(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the analyst review queue: the top 1% of transactions per model and day, ranked by score."""
    return publish_daily_queues(
        read_table(spark, data_dir, "score_log"),
        f"{output_folder(spark, out)}/review_queues",
    )

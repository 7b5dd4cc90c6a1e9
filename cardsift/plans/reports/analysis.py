"""End-to-end batch analysis: data quality checks, processed copy, summaries, models and run metrics."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from time import perf_counter

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.signals import FIRST_TEST_MONTH
from cardsift.models.evaluation import evaluate_model
from cardsift.models.features import held_out_rows, training_rows
from cardsift.models.training import MODEL_NAMES, TrainingLimits, trainer
from cardsift.operators.monitoring import split_stats
from cardsift.operators.profiles import build_card_profiles, risk_distribution
from cardsift.operators.quality import quality_metrics
from cardsift.operators.summaries import build_all_summaries
from cardsift.plans.ingest.copies import write_processed_copy
from cardsift.schemas import TRANSACTION
from cardsift.session import run_concurrently, local_frame
from cardsift.sources import filesystem
from cardsift.sources.scratch import output_folder, scratch_scope
from cardsift.sources.sinks import publish, require_source_outside_output
from cardsift.sources.tables import read_table
from cardsift.sources.zones import LakeZones

METRICS_FILE = "metrics.json"


@dataclass(frozen=True)
class AnalysisResult:
    """Outputs of an analysis run, each read back from storage."""

    processed: DataFrame
    summaries: dict[str, DataFrame]
    metrics: dict


class _StageRunner:
    """Runs named stages, recording each stage's duration and cleaning up its scratch data."""

    def __init__(self):
        self.seconds: dict[str, float] = {}

    def run(self, name: str, stage_fn: Callable, *args):
        start_time = perf_counter()
        with scratch_scope():
            result = stage_fn(*args)
        self.seconds[name] = round(perf_counter() - start_time, 2)
        return result


def analyze(
    transactions: DataFrame,
    base: str,
    test_from: int | datetime = FIRST_TEST_MONTH,
    limits: TrainingLimits = TrainingLimits(),
    few_files: bool = False,
) -> AnalysisResult:
    """Run the full analysis, overwriting previous outputs in ``base/processed`` and ``base/results``.

    The source is read once to write the processed copy. The remaining stages scan only the columns
    and months they need from that copy and run concurrently, so their timings overlap. The status
    in the metrics file stays ``running`` until all other outputs have been written.
    """
    spark = transactions.sparkSession
    zones = LakeZones(spark, base)
    stages = _StageRunner()
    start_time = perf_counter()
    require_source_outside_output(transactions, zones.processed)
    metrics_path = f"{zones.results}/{METRICS_FILE}"
    run_metadata = {
        "application_id": spark.sparkContext.applicationId,
        "started_at": datetime.now(timezone.utc).isoformat(timespec="seconds"),
    }
    filesystem.write_json(
        spark, metrics_path, {"status": "running", "run": run_metadata}
    )

    processed = stages.run(
        "processed_copy", write_processed_copy, transactions, zones.processed, few_files
    )
    model_metrics, data_metrics, (summaries, card_counts) = run_concurrently(
        spark,
        [
            partial(_train_and_evaluate, processed, stages, test_from, limits),
            partial(
                stages.run,
                "quality_checks",
                _publish_quality_and_split,
                processed,
                zones.results,
                test_from,
            ),
            partial(
                stages.run, "summaries", _publish_summaries, processed, zones.results
            ),
        ],
    )
    metrics = {
        "status": "complete",
        "run": run_metadata,
        **data_metrics,
        "distinct_cards": sum(card_counts.values()),
        "card_risk_distribution": card_counts,
        "models": model_metrics,
        "partitions": {
            "input": transactions.rdd.getNumPartitions(),
            "processed": processed.rdd.getNumPartitions(),
        },
        "timings_sec": stages.seconds
        | {"total": round(perf_counter() - start_time, 2)},
    }
    filesystem.write_json(spark, metrics_path, metrics)
    return AnalysisResult(
        processed, summaries, filesystem.read_json(spark, metrics_path)
    )


def _train_and_evaluate(
    processed: DataFrame,
    stages: _StageRunner,
    test_from: int | datetime,
    limits: TrainingLimits,
) -> list[dict]:
    """Train the models concurrently, evaluate each as soon as it is fitted, and return their metrics."""
    test_df = held_out_rows(processed, test_from)
    with trainer(training_rows(processed, test_from), limits) as fit:

        def fit_and_evaluate(name: str) -> dict:
            stage_suffix = name.lower().replace(" ", "_")
            model = stages.run(f"train_{stage_suffix}", fit, name)
            return stages.run(
                f"evaluate_{stage_suffix}", evaluate_model, model, test_df
            )

        return run_concurrently(
            processed.sparkSession,
            [partial(fit_and_evaluate, name) for name in MODEL_NAMES],
        )


def _publish_quality_and_split(
    processed: DataFrame, results: str, test_from: int | datetime
) -> dict:
    """Publish the data quality report and train/test split stats, and return both for the metrics file."""
    quality_df = publish(
        quality_metrics(processed.select(*TRANSACTION.names)),
        f"{results}/quality_report",
    )
    split_df = publish(split_stats(processed, test_from), f"{results}/time_split_stats")
    quality = dict(quality_df.collect())
    null_counts = {name: quality.pop(f"null:{name}") for name in TRANSACTION.names}
    splits = [row.asDict() for row in split_df.collect()]
    return {
        "records": quality.pop("records"),
        "quality": quality | {"null_counts": null_counts},
        "split": {split.pop("split_name"): split for split in splits},
    }


def _publish_summaries(
    processed: DataFrame, results: str
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Publish the eleven summaries and return them with the card count per risk class."""
    summary_dfs = build_all_summaries(processed) | {
        "card_risk_profile": build_card_profiles(processed)
    }
    write_tasks = [
        partial(publish, df, f"{results}/{name}") for name, df in summary_dfs.items()
    ]
    summaries = dict(
        zip(summary_dfs, run_concurrently(processed.sparkSession, write_tasks))
    )
    risk_counts = risk_distribution(summaries["card_risk_profile"]).collect()
    return summaries, {row.risk_flag: row.cards for row in risk_counts}


def _recall(model: dict, queue: str) -> float | None:
    return (
        100 * model["queues"][queue]["caught_fraud"] / model["frauds"]
        if model["frauds"]
        else None
    )


def model_overview(spark: SparkSession, metrics: dict) -> DataFrame:
    """Return one row per model in ``metrics``, with run-level counts and the model's evaluation metrics."""
    quality = metrics["quality"]
    splits = metrics["split"]
    counts = {
        "records": metrics["records"],
        **{
            name: quality[name]
            for name in (
                "null_values",
                "nonpositive_amounts",
                "invalid_labels",
                "duplicate_ids",
            )
        },
        "distinct_cards": metrics["distinct_cards"],
        **{
            f"{split_name}_rows": splits.get(split_name, {}).get("txns", 0)
            for split_name in ("train", "test")
        },
    }
    rows = [
        (
            model["model"],
            *counts.values(),
            model["auc_roc"],
            model["auc_pr"],
            *(_recall(model, queue) for queue in ("top1pct", "top5pct")),
        )
        for model in metrics["models"]
    ]
    count_schema = ", ".join(f"{name} bigint" for name in counts)
    metric_schema = (
        "auc_roc double, auc_pr double, recall_top1pct double, recall_top5pct double"
    )
    return local_frame(spark, rows, f"model string, {count_schema}, {metric_schema}")


def batch_analysis_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the full analysis on the transaction table and return one row of metrics per model."""
    analysis = analyze(
        read_table(spark, data_dir, "card_txns"), output_folder(spark, out)
    )
    return model_overview(spark, analysis.metrics)


def _iter_leaves(
    node: object, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], object]]:
    if isinstance(node, list):
        node = {str(index): item for index, item in enumerate(node, 1)}
    if not isinstance(node, dict):
        yield path, node
        return
    for key, child in node.items():
        yield from _iter_leaves(child, (*path, key))


def run_metrics_document(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the analysis and flatten its saved metrics into one row per value.

    ``metric`` is the value's dotted path in the JSON document, which makes runs easy to union and compare.
    """
    metrics = analyze(
        read_table(spark, data_dir, "card_txns"), output_folder(spark, out)
    ).metrics
    metrics = metrics | {
        "models": {model["model"]: model for model in metrics["models"]}
    }
    rows = [
        (
            path[0],
            ".".join(path),
            float(value) if isinstance(value, int | float) else None,
            value if isinstance(value, str) else None,
        )
        for path, value in _iter_leaves(metrics)
    ]
    return local_frame(
        spark, rows, "section string, metric string, number double, text string"
    )

"""Tests that the full analysis writes all outputs and reports accurate run metrics."""

import json

import pytest

from cardsift.definitions import get_sql_definition
from cardsift.jobs import JOBS
from cardsift.models.training import MODEL_NAMES
from cardsift.plans.reports import analysis
from cardsift.sources.tables import read_table
from tests.support import Stop, make_df, run_sql, run_in_parallel, stop, make_txn


def load_saved_metrics(base):
    return json.loads((base / "results" / analysis.METRICS_FILE).read_text())


@pytest.fixture(scope="module")
def base(tmp_path_factory):
    return tmp_path_factory.mktemp("analysis")


@pytest.fixture(scope="module")
def status_after_a_stop(spark, base):
    """Crash a run on different input, leaving stale outputs in the base directory, and return its status."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        patch.setattr(analysis, "trainer", stop)
        analysis.analyze(
            make_df(spark, [make_txn(merchant_category="Left over")]), str(base)
        )
    return load_saved_metrics(base)["status"]


@pytest.fixture(scope="module")
def runs(spark, data_dir, awkward_dir, base, status_after_a_stop):
    jobs = {
        "rerun": lambda: analysis.analyze(
            read_table(spark, awkward_dir, "card_txns"), str(base)
        ),
        "overview": lambda: analysis.batch_analysis_job(spark, data_dir).collect(),
        "document": lambda: analysis.run_metrics_document(
            spark, awkward_dir, str(base / "other")
        ).collect(),
    }
    return run_in_parallel(lambda name: jobs[name](), jobs)


def test_interrupted_run_is_not_marked_complete(status_after_a_stop):
    assert status_after_a_stop == "running"


def test_metrics_document_is_complete(runs, base):
    metrics = load_saved_metrics(base)
    assert metrics == runs["rerun"].result().metrics and metrics["status"] == "complete"
    stages = {"processed_copy", "quality_checks", "summaries", "total"}
    for model in ("logistic_regression", "random_forest", "gradient_boosted_trees"):
        stages |= {f"train_{model}", f"evaluate_{model}"}
    assert (
        set(metrics["timings_sec"]) == stages
        and min(metrics["partitions"].values()) >= 1
    )
    assert (
        sum(period["txns"] for period in metrics["split"].values())
        == metrics["records"]
    )
    assert tuple(model["model"] for model in metrics["models"]) == MODEL_NAMES
    for model in metrics["models"]:
        assert len(model["leading_features"]) == 12 and list(model["queues"]) == [
            "top1pct",
            "top5pct",
        ]
        for queue in model["queues"].values():
            assert (
                sum(queue["confusion"].values()) == metrics["split"]["test"]["labelled"]
            )


def test_overview_counts_match_sql_and_models_meet_thresholds(runs, data_dir):
    def query_expected(job, key_col, value_col):
        return {
            row[key_col]: row[value_col]
            for row in run_sql(get_sql_definition(JOBS[job]), data_dir).to_pylist()
        }

    quality_metrics = query_expected("quality_report", "metric", "metric_value")
    split_counts = query_expected("time_split_stats", "split_name", "txns")
    expected_counts = {
        name: count
        for name, count in quality_metrics.items()
        if not name.startswith("null:")
    } | {
        "distinct_cards": sum(
            query_expected("card_risk_distribution", "risk_flag", "cards").values()
        ),
        "train_rows": split_counts["train"],
        "test_rows": split_counts["test"],
    }
    overview = runs["overview"].result()
    assert tuple(row.model for row in overview) == MODEL_NAMES
    for row in overview:
        assert {name: row[name] for name in expected_counts} == expected_counts
        assert row.auc_roc >= 0.7 and 0 < row.auc_pr <= 1
        assert 0 < row.recall_top1pct <= row.recall_top5pct <= 100


def test_flattened_metrics_contain_each_saved_value_once(runs, base):
    rows = runs["document"].result()
    saved = load_saved_metrics(base / "other")
    values = {row.metric: row.text or row.number for row in rows}
    assert len(values) == len(rows) and {row.section for row in rows} == set(saved)
    assert values["status"] == "complete"
    assert (
        values["quality.null_counts.amount"]
        == saved["quality"]["null_counts"]["amount"]
    )
    assert (
        values["models.Random Forest.queues.top5pct.flagged"]
        == saved["models"][1]["queues"]["top5pct"]["flagged"]
    )

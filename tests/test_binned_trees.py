"""Tests that trees trained on binned features match MLlib's models while using far less memory."""

import json
import random
from datetime import datetime
from functools import partial

import numpy as np
import pytest

from cardsift.models import binning, boosting, fitted, forest, training, trees
from cardsift.models.explain import rank_features
from cardsift.models.features import FeatureEncoding, held_out_rows, training_rows
from cardsift.models.fitted import BinnedTreeModel, TreeModel, load_model
from cardsift.models.training import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    train_model,
    train_models,
)
from cardsift.plans.ingest.landing import land_and_analyze
from cardsift.plans.reports.analysis import METRICS_FILE, analyze, model_overview
from cardsift.plans.scoring import trained
from cardsift.sources.tables import read_table
from tests.measures import auc_roc
from tests.support import (
    make_csv_line,
    make_file_lines,
    make_df,
    stop,
    make_txn,
    write_tables,
)


def payments(count=16_000):
    """Generate synthetic transactions where fraud correlates with one category, one channel and high amount ratios."""
    rng = random.Random(4)

    def make_random_txn(index):
        category = rng.choice(["Grocery"] * 4 + ["Fuel"] * 3 + ["", None, "Jewelry"])
        channel = rng.choice(["POS", "POS", "Online", "ATM"])
        amount_ratio = rng.lognormvariate(0, 1)
        fraud_prob = (
            0.02
            + 0.3 * (category == "Jewelry")
            + 0.1 * (channel == "Online")
            + 0.4 * (amount_ratio > 3)
        )
        return make_txn(
            transaction_id=f"T{index}",
            transaction_ts=datetime(2025, rng.randint(1, 12), 1, rng.randrange(24)),
            merchant_category=category,
            channel=channel,
            amount=rng.choice([None, 0.0, round(rng.uniform(1, 900), 2)]),
            amount_vs_card_avg=amount_ratio,
            is_fraud=int(rng.random() < fraud_prob),
        )

    return [make_random_txn(index) for index in range(count)]


def scores(model, df):
    return np.array([row.p for row in model.score(df).select("p").collect()])


@pytest.fixture(scope="module")
def transactions(spark, tmp_path_factory):
    return read_table(
        spark,
        write_tables(tmp_path_factory.mktemp("payments"), card_txns=payments()),
        "card_txns",
    )


@pytest.fixture(scope="module")
def by_mllib(transactions):
    return {model.name: model for model in train_models(training_rows(transactions))}


@pytest.fixture(scope="module")
def by_bins(transactions):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "MAX_MLLIB_TREE_ROWS", 0)
        return {
            model.name: model for model in train_models(training_rows(transactions))
        }


def test_only_large_training_sets_are_binned(by_bins, by_mllib):
    for name in (FOREST, BOOSTED):
        assert isinstance(by_bins[name], BinnedTreeModel) and isinstance(
            by_mllib[name], TreeModel
        )


@pytest.mark.parametrize("name", [LOGISTIC, BOOSTED])
def test_training_scores_match_mllib(transactions, by_bins, by_mllib, name):
    train_df = training_rows(transactions)
    assert scores(by_bins[name], train_df) == pytest.approx(
        scores(by_mllib[name], train_df), abs=1e-9
    )


def test_binned_forest_matches_mllib_within_sampling_noise(
    transactions, by_bins, by_mllib
):
    holdout_df = held_out_rows(transactions)
    labels = [row.is_fraud for row in holdout_df.collect()]
    actual, expected = (
        scores(models[FOREST], holdout_df) for models in (by_bins, by_mllib)
    )
    assert np.corrcoef(actual, expected)[
        0, 1
    ] > 0.99 and actual.mean() == pytest.approx(expected.mean(), abs=0.01)
    assert auc_roc(list(zip(actual, labels))) == pytest.approx(
        auc_roc(list(zip(expected, labels))), abs=0.01
    )


@pytest.mark.parametrize("name", [FOREST, BOOSTED])
def test_tree_count_and_depth_match_mllib(by_bins, by_mllib, name):
    ensemble = by_bins[name].ensemble
    classifier = by_mllib[name].classifier
    assert len(ensemble) == len(classifier.treeWeights)
    assert (
        max(node.bit_length() for splits, _ in ensemble for node, _, _ in splits)
        == classifier.getMaxDepth()
    )


@pytest.mark.parametrize(("name", "tolerance"), [(BOOSTED, 0.001), (FOREST, 0.05)])
def test_feature_importances_are_normalized_and_match_mllib(
    by_bins, by_mllib, name, tolerance
):
    importances = dict(rank_features(by_bins[name]))
    assert importances == pytest.approx(
        dict(rank_features(by_mllib[name])), abs=tolerance
    )
    assert min(importances.values()) == importances["customer_age"] == 0 and sum(
        importances.values()
    ) == pytest.approx(1)


def test_large_analysis_evaluates_all_models_and_releases_cache(
    spark, transactions, tmp_path, monkeypatch
):
    monkeypatch.setattr(training, "MAX_MLLIB_TREE_ROWS", 0)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    overview = model_overview(
        spark, analyze(transactions, str(tmp_path)).metrics
    ).collect()
    assert [row.model for row in overview] == [LOGISTIC, FOREST, BOOSTED]
    assert all(
        row.auc_roc > 0.8 and 0 < row.recall_top1pct <= row.recall_top5pct
        for row in overview
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize("name", [FOREST, BOOSTED])
def test_reloaded_model_produces_identical_scores(spark, by_bins, tmp_path, name):
    df = make_df(
        spark,
        [
            *payments(50),
            {},
            make_txn(amount=1e15, merchant_category="Toys", channel="Phone"),
        ],
    )
    by_bins[name].save(spark, str(tmp_path))
    reloaded_scores = scores(load_model(spark, str(tmp_path)), df).tolist()
    assert reloaded_scores == scores(by_bins[name], df).tolist()
    assert len(reloaded_scores) == 52 and all(0 <= p <= 1 for p in reloaded_scores)


def test_binned_partitions_are_bounded_and_use_one_byte_per_value(
    transactions, monkeypatch
):
    monkeypatch.setattr(binning, "MAX_TASK_ROWS", 500)
    monkeypatch.setattr(binning, "BLOCK_ROWS", 50)
    encoding = FeatureEncoding.fit(transactions)
    with binning.binned(transactions, encoding, seed=7) as binned_rows:
        partitions = [
            np.hstack(blocks) for blocks in binned_rows.blocks.values().glom().collect()
        ]
    labels = np.hstack(partitions)[-1]
    assert (len(labels), labels.sum()) == (encoding.rows, encoding.frauds)
    assert max(bins.nbytes for bins in partitions) <= 14 * (500 + 50)


@pytest.mark.parametrize("copies", [1, 6])
def test_partition_size_stays_bounded_as_training_set_grows(
    spark, transactions, monkeypatch, copies
):
    monkeypatch.setattr(training, "MAX_PARTITION_ROWS", 2000)
    df = transactions.crossJoin(spark.range(copies))
    partition_sizes = (
        training._partition_tree_rows(df, FeatureEncoding.fit(df))
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert (
        sum(partition_sizes) == copies * transactions.count()
        and max(partition_sizes) <= 1.25 * 2000
    )


def test_binned_forest_is_independent_of_row_order_and_partitioning(spark, monkeypatch):
    monkeypatch.setattr(training, "MAX_MLLIB_TREE_ROWS", 0)
    monkeypatch.setattr(training, "MAX_PARTITION_ROWS", 400)
    input_dfs = [
        make_df(spark, payments(1000)),
        make_df(spark, reversed(payments(1000))).repartition(3),
    ]
    first, second = (train_model(df, FOREST).ensemble for df in input_dfs)
    assert first == second


@pytest.mark.parametrize("label", [0, 1])
def test_binned_trees_handle_single_class_and_null_categories(
    spark, monkeypatch, label
):
    monkeypatch.setattr(training, "MAX_MLLIB_TREE_ROWS", 0)
    train_df = make_df(
        spark, [make_txn(is_fraud=label, merchant_category=None, channel=None)] * 20
    )
    for model in train_models(train_df, [FOREST, BOOSTED]):
        assert scores(model, make_df(spark, payments(5))) == pytest.approx(
            label, abs=0.05
        )


def test_land_and_analyze_avoids_mllib_trees_for_large_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(training, "MAX_MLLIB_TREE_ROWS", 100)
    for name in (FOREST, BOOSTED):
        monkeypatch.setitem(training._ESTIMATORS, name, stop)
    lines = [",".join(make_txn()), *(make_csv_line(**txn) for txn in payments(2000))]
    input_dir = write_tables(
        tmp_path / "tables", txn_lines=make_file_lines("payments.csv", lines)
    )
    totals_df = land_and_analyze(spark, input_dir, str(tmp_path / "base"))
    assert totals_df.filter("output_name = 'processed'").first().row_count == 2000
    models = json.loads((tmp_path / "base" / "results" / METRICS_FILE).read_text())[
        "models"
    ]
    assert len(models) == 3 and all(model["auc_roc"] > 0.7 for model in models)


@pytest.mark.parametrize(
    ("module", "fit"),
    [
        (forest, partial(forest.fit_forest, trees=1, depth=4, seed=7)),
        (boosting, partial(boosting.fit_boosted_trees, rounds=1, depth=4, step=0.1)),
    ],
    ids=[FOREST, BOOSTED],
)
def test_histograms_below_root_aggregate_at_most_half_the_rows(
    spark, transactions, monkeypatch, module, fit
):
    row_count = spark.sparkContext.accumulator(0)
    original_histograms = trees.histograms

    def histograms_spy(parts, *args, **kwargs):
        parts = list(parts)
        row_count.add(
            sum(
                bins.shape[1] if weights is None else weights.sum()
                for bins, _, weights, *_ in parts
            )
        )
        return original_histograms(parts, *args, **kwargs)

    monkeypatch.setattr(module, "histograms", histograms_spy)
    with binning.binned(
        transactions, FeatureEncoding.fit(transactions), seed=7
    ) as binned_rows:
        fit("stump", binned_rows, depth=1)
        root_row_count, row_count.value = row_count.value, 0
        ((splits, _),) = fit("tree", binned_rows).ensemble
    assert splits[-1][
        0
    ].bit_length() > 2 and root_row_count < row_count.value <= root_row_count * (
        1 + 3 / 2
    )


@pytest.mark.parametrize("rows", [0, 1, 1003])
@pytest.mark.parametrize("depth", [0, 3, 8])
def test_assign_leaves_matches_row_by_row_traversal(rows, depth):
    rng, splits_by_node = random.Random(depth), {}
    for node in range(1, 1 << depth):
        if node == 1 or (node // 2 in splits_by_node and rng.random() < 0.9):
            splits_by_node[node] = rng.randrange(13), rng.randrange(3)
    bins = np.random.default_rng(0).integers(4, size=(14, rows), dtype=np.uint8)

    def find_leaf(row, node=1):
        while node in splits_by_node:
            feature, split_bin = splits_by_node[node]
            node = 2 * node + int(
                row[feature] > split_bin if feature < 11 else row[feature] == split_bin
            )
        return node

    splits = [(node, *split) for node, split in splits_by_node.items()]
    assert trees.assign_leaves(splits, bins).tolist() == [
        find_leaf(row) for row in bins.T
    ]


def test_split_shared_across_trees_is_evaluated_once(monkeypatch):
    original_packbits, calls = np.packbits, []
    monkeypatch.setattr(
        np, "packbits", lambda mask: calls.append(1) or original_packbits(mask)
    )
    bins = np.random.default_rng(0).integers(4, size=(14, 100), dtype=np.uint8)
    stump = ([(1, 2, 1)], [0.0, 0.0, 1.0, 3.0])
    assert (
        trees.leaf_sums([stump] * 5, bins).tolist()
        == np.where(bins[2] > 1, 15.0, 5.0).tolist()
    )
    assert len(calls) == 1


def test_scoring_combines_small_batches_without_changing_scores(
    spark, transactions, by_bins, monkeypatch
):
    model = by_bins[FOREST]
    df = transactions.coalesce(1)
    call_count = spark.sparkContext.accumulator(0)
    leaf_sums = trees.leaf_sums
    monkeypatch.setattr(
        fitted, "leaf_sums", lambda *args: call_count.add(1) or leaf_sums(*args)
    )
    columns = np.array(
        model.encoding.index(df).select(*model.encoding.indexed_columns).collect()
    ).T
    bins = trees.to_bins(
        columns, model.thresholds, binning.bin_counts(model.encoding, model.thresholds)
    )
    assert bins.shape[1] > int(
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    assert (
        scores(model, df).tolist()
        == (leaf_sums(model.ensemble, bins) / len(model.ensemble)).tolist()
    )
    assert call_count.value == 1


def test_concatenated_blocks_are_bounded_and_preserve_row_order():
    bins = np.arange(46).reshape(2, 23)
    blocks = list(trees.concat_into_blocks(np.array_split(bins, 8, axis=1), rows=7))
    assert [block.shape[1] for block in blocks] == [9, 9, 5] and np.array_equal(
        np.hstack(blocks), bins
    )
    assert not list(trees.concat_into_blocks([], rows=7))


@pytest.fixture
def large_dir(tmp_path, monkeypatch):
    """Return a data directory that exceeds the MLlib tree row limit, with those estimators patched to raise."""
    monkeypatch.setattr(training, "MAX_MLLIB_TREE_ROWS", 100)
    for name in (FOREST, BOOSTED):
        monkeypatch.setitem(training._ESTIMATORS, name, stop)
    return write_tables(tmp_path / "tables", card_txns=payments(2000))


def get_holdout_ids(count):
    return sorted(
        txn["transaction_id"]
        for txn in payments(count)
        if txn["transaction_ts"].month >= 10
    )


def test_model_selection_saves_best_model_and_builds_queue_for_large_input(
    spark, large_dir, tmp_path
):
    queue = (
        trained.best_model_selection(spark, large_dir, str(tmp_path))
        .orderBy("queue_rank")
        .collect()
    )
    aucs = {
        LOGISTIC: queue[0].auc_logistic,
        FOREST: queue[0].auc_forest,
        BOOSTED: queue[0].auc_boosted,
    }
    assert (
        load_model(spark, f"{tmp_path}/best_model").name
        == queue[0].model
        == max(aucs, key=aucs.get)
    )
    assert (
        len(queue) == np.ceil(len(get_holdout_ids(2000)) / 100)
        and min(aucs.values()) > 0.7
    )


def test_boosted_trees_score_all_holdout_rows_for_large_input(spark, large_dir):
    rows = trained.boosted_trees_scores(spark, large_dir).collect()
    assert sorted(row.transaction_id for row in rows) == get_holdout_ids(2000)
    assert auc_roc([(row.p, row.is_fraud) for row in rows]) > 0.7


def test_random_forest_scores_all_holdout_rows_for_large_input(spark, large_dir):
    rows = trained.random_forest_scores(spark, large_dir).collect()
    assert sorted(row.transaction_id for row in rows) == get_holdout_ids(2000)
    assert auc_roc([(row.p, row.is_fraud) for row in rows]) > 0.7

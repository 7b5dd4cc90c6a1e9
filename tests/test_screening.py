"""Tests for review policies that combine the model's review queue with the screening rules."""

from cardsift.functions.signals import is_labelled
from cardsift.operators.screening import backtest_rules, compare_policies, with_rule_hit
from cardsift.plans.scoring.trained import queue_and_rules_backtest
from cardsift.session import local_frame
from cardsift.sources.tables import read_table
from tests.support import assert_same_rows


def test_rule_hit_count_matches_backtest_flagged_count(spark, awkward_dir):
    labelled_df = read_table(spark, awkward_dir, "card_txns").filter(is_labelled())
    hit_counts = dict(
        with_rule_hit(labelled_df, labelled_df).groupBy("rule_hit").count().collect()
    )
    flagged_count = (
        backtest_rules(labelled_df).filter("rule_name = 'any'").first().flagged
    )
    assert hit_counts == {
        True: flagged_count,
        False: labelled_df.count() - flagged_count,
    }


def test_model_with_complementary_rules_outperforms_same_size_model_queue(spark):
    rows = [
        (1 - rank / 1000, rank in (0, 150, 151), int(rank in (0, 1, 150)), 10.0)
        for rank in range(201)
    ]
    result_df = compare_policies(
        local_frame(
            spark, rows, "p double, rule_hit boolean, is_fraud int, amount double"
        )
    )
    assert_same_rows(
        result_df.select("policy", "flagged", "caught_fraud", "caught_amount"),
        [
            ("model", 3, 2, 20.0),
            ("rules", 3, 2, 20.0),
            ("both", 1, 1, 10.0),
            ("either", 5, 3, 30.0),
            ("model_same_size", 5, 2, 20.0),
        ],
    )


def test_policy_counts_reconcile_and_model_lift_is_at_least_3x(spark, data_dir):
    metrics = {
        row.policy: row for row in queue_and_rules_backtest(spark, data_dir).collect()
    }
    for column in ("flagged", "caught_fraud"):
        assert (
            metrics["model"][column] + metrics["rules"][column]
            == metrics["both"][column] + metrics["either"][column]
        )
    assert (
        metrics["model"].precision_pct
        >= 300 * metrics["model"].test_frauds / metrics["model"].test_rows
    )

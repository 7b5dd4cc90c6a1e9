"""Registry of all jobs that run on a directory of input tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cardsift.plans.cards import history, risk, store
from cardsift.plans.ingest import copies, corrections, landing, validation, warehouse
from cardsift.plans.quality import checks, cleaning, reconciliation
from cardsift.plans.reports import analysis, findings, sql_suite, summaries
from cardsift.plans.scoring import delayed_labels, logged, preparation, rules, trained
from cardsift.streaming import alerts, events, files, labels, scoring, totals

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        history.card_velocity_24h,
        history.card_minutes_since_last,
        history.amount_vs_card_average,
        history.history_features_backfill,
        risk.card_risk_profile,
        risk.card_risk_distribution,
        risk.fraud_by_stored_risk_flag,
        risk.card_risk_migration,
        risk.fraud_linked_cards,
        risk.compromise_points,
        store.card_store_bulk_load,
        store.card_store_apply_puts,
        store.card_profile_refresh,
        store.card_store_reads,
        copies.processed_copy_write,
        copies.time_ordered_export,
        corrections.corrections_merge,
        corrections.correction_impact,
        landing.land_raw_files,
        landing.land_and_analyze,
        validation.csv_validated_ingest,
        validation.csv_schema_check,
        warehouse.warehouse_load_job,
        warehouse.warehouse_catalog_job,
        checks.quality_report,
        checks.duplicate_id_report,
        checks.dictionary_violations,
        checks.card_store_audit,
        checks.redelivered_lines,
        checks.feed_delivery_report,
        cleaning.clean_transactions,
        reconciliation.channel_crosscheck_job,
        reconciliation.channel_result_diff,
        reconciliation.reconcile_results,
        analysis.batch_analysis_job,
        analysis.run_metrics_document,
        findings.overall_fraud_kpis,
        findings.international_velocity_lift,
        findings.riskiest_merchants,
        findings.merchant_watchlist,
        findings.night_vs_day,
        findings.segment_share_and_lift,
        findings.top_categories_pooled_share,
        findings.calendar_month_stability,
        findings.report_findings,
        findings.action_rule_backtest,
        findings.approx_distinct_cards,
        findings.approx_signal_quantiles,
        findings.class_sample,
        sql_suite.sql_suite_job,
        summaries.category_summary,
        summaries.channel_summary,
        summaries.state_summary,
        summaries.hour_summary,
        summaries.amount_band_summary,
        summaries.month_summary,
        summaries.age_summary,
        summaries.region_summary,
        summaries.channel_category_rank,
        summaries.daily_trend,
        logged.score_auc_exact,
        logged.approx_monthly_auc,
        logged.score_calibration,
        logged.review_queue_metrics,
        logged.approx_queue_thresholds,
        logged.confusion_top1pct,
        logged.queue_size_for_recall,
        logged.review_cost_curve,
        logged.model_queue_overlap,
        logged.daily_review_queue,
        preparation.time_split_stats,
        preparation.train_test_drift,
        preparation.feature_slot_names,
        preparation.model_feature_vectors,
        rules.rule_risk_score,
        rules.rule_score_reasons,
        rules.rule_score_backtest,
        trained.logistic_regression_scores,
        trained.random_forest_scores,
        trained.boosted_trees_scores,
        trained.logistic_coefficients,
        trained.tree_feature_importance,
        trained.best_model_selection,
        trained.review_queue_blind_spots,
        trained.queue_and_rules_backtest,
        trained.monthly_retrain_backtest,
        trained.score_new_events,
        delayed_labels.label_delay_report,
        delayed_labels.card_profile_as_of,
        delayed_labels.as_of_training_job,
        alerts.stream_velocity_alerts,
        alerts.stream_rapid_repeat_bursts,
        events.stream_event_landing,
        events.stream_profile_lookup,
        files.stream_file_ingest,
        labels.stream_label_matching,
        scoring.stream_model_scoring,
        totals.stream_hourly_fraud_rates,
        totals.stream_daily_trend,
        totals.stream_card_profiles,
    )
}

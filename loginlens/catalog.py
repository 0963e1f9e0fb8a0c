"""Registry of CLI jobs. Each takes a SparkSession as its first argument and returns a DataFrame."""

from __future__ import annotations

from loginlens.plans import (
    alerts,
    classification,
    daily,
    dashboard,
    detection,
    exploration,
    features,
    full_run,
    incremental,
    loading,
    profiles,
    signatures,
    training_sets,
)
from loginlens.streaming import live

_JOBS = (
    full_run.full_run,
    full_run.full_run_with_restart,
    loading.ingest_access_logs,
    loading.ingest_quarantine,
    loading.schema_check,
    loading.null_rates,
    loading.label_coverage,
    loading.session_numbering,
    loading.upsert_session_feed,
    exploration.eda_report,
    exploration.entity_sanity,
    exploration.entity_hour_histogram,
    exploration.entity_top_resources,
    exploration.sample_entities,
    exploration.ip_burst_summary,
    exploration.log_duration_histogram,
    exploration.export_command_share,
    exploration.top_entities,
    exploration.entity_list,
    exploration.unseen_resources,
    exploration.attack_techniques,
    exploration.approx_duration_quantiles,
    exploration.approx_entity_cardinalities,
    exploration.approx_ip_fanout,
    profiles.entity_profiles,
    profiles.population_profile,
    profiles.population_profile_as_of,
    profiles.population_frequencies,
    profiles.ema_baselines,
    profiles.effective_profile,
    profiles.ema_frequencies,
    profiles.blended_resource_frequencies,
    profiles.drift_comparison,
    profiles.gated_profile_update,
    features.deviation_features,
    features.travel_velocity,
    features.fingerprint_mismatch,
    features.resource_novelty,
    features.transition_novelty,
    features.transition_counts,
    features.trailing_auth_failures,
    features.feature_means_by_label,
    features.feature_auc,
    features.profile_settings_sweep,
    incremental.resume_entity_profiles,
    incremental.resume_profile_habits,
    incremental.append_deviation_features,
    incremental.backfill_deviation_features,
    training_sets.stratified_split,
    training_sets.standardized_features,
    training_sets.minority_neighbours,
    training_sets.approx_minority_neighbours,
    training_sets.smote_oversample,
    training_sets.class_weights,
    detection.train_detectors,
    detection.isolation_forest_scores,
    detection.boosted_risk_scores,
    classification.train_attack_classifier,
    classification.attack_type_predictions,
    alerts.explained_alerts,
    alerts.tree_attributions,
    alerts.alert_workspace,
    alerts.export_alerts,
    alerts.score_new_sessions,
    daily.daily_alert_run,
    daily.daily_backtest,
    dashboard.dashboard_tables,
    dashboard.review_workload,
    dashboard.search_alerts,
    dashboard.investigate_alert,
    dashboard.entity_history,
    dashboard.model_health,
    signatures.brute_force_bursts,
    signatures.credential_stuffing_sprays,
    signatures.impossible_travel,
    signatures.device_spoofing,
    signatures.lateral_movement,
    signatures.slow_exfiltration,
    signatures.insider_drift,
    signatures.signature_scorecard,
    live.stream_session_upserts,
    live.stream_reorder_late,
    live.stream_ip_failures,
    live.stream_failure_windows,
    live.stream_brute_force_bursts,
    live.stream_entity_features,
    live.stream_reordered_features,
    live.stream_entity_profiles,
    live.stream_alerts,
    live.stream_feed_alerts,
    live.stream_risk_gated_profiles,
)

JOBS = {job.__name__: job for job in _JOBS}

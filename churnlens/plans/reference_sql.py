"""Reference SQL per job, for DuckDB over the input tables registered as views under their names.

Each entry pairs a job of (spark, folder) with the SQL that states what it
returns; the test suite runs both and compares the rows.
"""

from __future__ import annotations

from churnlens.plans import analysis as ana
from churnlens.plans import history as his
from churnlens.plans import modeling as mod
from churnlens.plans import quality as qua
from churnlens.plans import reporting as rep
from churnlens.plans import scoring as sco
from churnlens.plans import segments as seg
from churnlens.plans import staging as stg

CHECKS = {
    "headline_kpis": (seg.headline_kpis, seg.HEADLINE_KPIS_SQL),
    "churn_by_segment": (seg.churn_by_segment, seg.CHURN_BY_SEGMENT_SQL),
    "stack_dimensions": (seg.stack_dimensions, seg.STACK_DIMENSIONS_SQL),
    "segment_wilson": (seg.segment_wilson, seg.SEGMENT_WILSON_SQL),
    "segment_contrasts": (seg.segment_contrasts, seg.SEGMENT_CONTRASTS_SQL),
    "profile_vs_rest": (seg.profile_vs_rest, seg.PROFILE_VS_REST_SQL),
    "outcome_histogram": (seg.outcome_histogram, seg.OUTCOME_HISTOGRAM_SQL),
    "outcome_profile": (seg.outcome_profile, seg.OUTCOME_PROFILE_SQL),
    "cohort_rates": (seg.cohort_rates, seg.COHORT_RATES_SQL),
    "rate_pivot": (seg.rate_pivot, seg.RATE_PIVOT_SQL),
    "revenue_pareto": (seg.revenue_pareto, seg.REVENUE_PARETO_SQL),
    "revenue_top_segments": (seg.revenue_top_segments, seg.REVENUE_TOP_SEGMENTS_SQL),
    "charge_deciles": (seg.charge_deciles, seg.CHARGE_DECILES_SQL),
    "slice_customers": (seg.slice_customers, seg.SLICE_CUSTOMERS_SQL),
    "slice_measures": (seg.slice_measures, seg.SLICE_MEASURES_SQL),
    "segment_drilldown": (seg.segment_drilldown, seg.SEGMENT_DRILLDOWN_SQL),
    "risk_band_summary": (seg.risk_band_summary, seg.RISK_BAND_SUMMARY_SQL),
    "call_list": (seg.call_list, seg.CALL_LIST_SQL),
    "dictionary_encode": (seg.dictionary_encode, seg.DICTIONARY_ENCODE_SQL),
    "attach_scores": (sco.attach_scores, sco.ATTACH_SCORES_SQL),
    "scores_merge": (sco.scores_merge, sco.SCORES_MERGE_SQL),
    "score_table": (sco.score_table, sco.SCORE_TABLE_SQL),
    "roc_curve": (sco.roc_curve, sco.ROC_CURVE_SQL),
    "roc_auc": (sco.roc_auc, sco.ROC_AUC_SQL),
    "pr_curve": (sco.pr_curve, sco.PR_CURVE_SQL),
    "average_precision": (sco.average_precision, sco.AVERAGE_PRECISION_SQL),
    "threshold_metrics": (sco.threshold_metrics, sco.THRESHOLD_METRICS_SQL),
    "brier_score": (sco.brier_score, sco.BRIER_SCORE_SQL),
    "lift_gains": (sco.lift_gains, sco.LIFT_GAINS_SQL),
    "calibration": (sco.calibration, sco.CALIBRATION_SQL),
    "score_model_comparison": (sco.score_model_comparison, sco.SCORE_MODEL_COMPARISON_SQL),
    "campaign_value": (sco.campaign_value, sco.CAMPAIGN_VALUE_SQL),
    "threshold_curve": (sco.threshold_curve, sco.THRESHOLD_CURVE_SQL),
    "target_groups": (sco.target_groups, sco.TARGET_GROUPS_SQL),
    "save_rate_sensitivity": (sco.save_rate_sensitivity, sco.SAVE_RATE_SENSITIVITY_SQL),
    "sensitivity_grid": (sco.sensitivity_grid, sco.SENSITIVITY_GRID_SQL),
    "campaign_scenarios": (sco.campaign_scenarios, sco.CAMPAIGN_SCENARIOS_SQL),
    "target_profile": (sco.target_profile, sco.TARGET_PROFILE_SQL),
    "audit_checks": (qua.audit_checks, qua.AUDIT_CHECKS_SQL),
    "cleaning_log": (qua.cleaning_log, qua.CLEANING_LOG_SQL),
    "source_validate": (qua.source_validate, qua.SOURCE_VALIDATE_SQL),
    "table_invariants": (qua.table_invariants, qua.TABLE_INVARIANTS_SQL),
    "reconcile_metrics": (qua.reconcile_metrics, qua.RECONCILE_METRICS_SQL),
    "contingency": (ana.contingency, ana.CONTINGENCY_SQL),
    "tenure_curve": (ana.tenure_curve, ana.TENURE_CURVE_SQL),
    "km_by_group": (ana.km_by_group, ana.KM_BY_GROUP_SQL),
    "km_checkpoints": (ana.km_checkpoints, ana.KM_CHECKPOINTS_SQL),
    "single_feature_auc": (ana.single_feature_auc, ana.SINGLE_FEATURE_AUC_SQL),
    "stratified_split": (mod.stratified_split, mod.STRATIFIED_SPLIT_SQL),
    "stratified_folds": (mod.stratified_folds, mod.STRATIFIED_FOLDS_SQL),
    "split_id_overlap": (mod.split_id_overlap, mod.SPLIT_ID_OVERLAP_SQL),
    "feature_overlap": (mod.feature_overlap, mod.FEATURE_OVERLAP_SQL),
    "km_confidence": (ana.km_confidence, ana.KM_CONFIDENCE_SQL),
    "curve_json_roundtrip": (rep.curve_json_roundtrip, ana.CURVE_JSON_ROUNDTRIP_SQL),
    "facts_upsert": (rep.facts_upsert, rep.FACTS_UPSERT_SQL),
    "json_numeric_leaves": (rep.json_numeric_leaves, rep.JSON_NUMERIC_LEAVES_SQL),
    "best_threshold": (sco.best_threshold, sco.BEST_THRESHOLD_SQL),
    "column_profile": (qua.column_profile, qua.COLUMN_PROFILE_SQL),
    "iqr_outliers": (qua.iqr_outliers, qua.IQR_OUTLIERS_SQL),
    "top_values": (qua.top_values, qua.TOP_VALUES_SQL),
    "publish_tables": (qua.publish_tables, qua.PUBLISH_TABLES_SQL),
    "dedup_by_key": (stg.dedup_by_key, stg.DEDUP_BY_KEY_SQL),
    "normalize_text": (stg.normalize_text, stg.NORMALIZE_TEXT_SQL),
    "encode_flags": (stg.encode_flags, stg.ENCODE_FLAGS_SQL),
    "impute_blank_numeric": (stg.impute_blank_numeric, stg.IMPUTE_BLANK_NUMERIC_SQL),
    "tenure_bands": (stg.tenure_bands, stg.TENURE_BANDS_SQL),
    "charge_bands": (stg.charge_bands, stg.CHARGE_BANDS_SQL),
    "addon_count": (stg.addon_count, stg.ADDON_COUNT_SQL),
    "customer_history": (his.customer_history, his.CUSTOMER_HISTORY_SQL),
    "monthly_churn": (his.monthly_churn, his.MONTHLY_CHURN_SQL),
    "lifetime_value": (his.lifetime_value, his.LIFETIME_VALUE_SQL),
    "churn_scores_drift": (his.churn_scores_drift, his.CHURN_SCORES_DRIFT_SQL),
    "stage_customers": (stg.stage_customers, stg.STAGE_CUSTOMERS_SQL),
}

ORACLE = {name: sql for name, (_, sql) in CHECKS.items()}

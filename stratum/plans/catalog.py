"""Name → job registry of the views and jobs, with their input tables.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
landed and reference tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from stratum.ml import backtest, churn, features, models, targets
from stratum.text import assistant
from stratum.plans import (advanced, commercial, customer, dashboard, external, feeds, history, ingest, operations, profiles,
                           quality, records, revenue, report, statistics, trends)

VIEWS = {
    "monthly_revenue": revenue.monthly_revenue,
    "yoy_revenue_growth": revenue.yoy_revenue_growth,
    "rolling_revenue": revenue.rolling_revenue,
    "product_revenue_rank": revenue.product_revenue_rank,
    "customer_pareto": revenue.customer_pareto,
    "regional_performance": revenue.regional_performance,
    "revenue_anomalies": revenue.revenue_anomalies,
    "star_monthly_rollup": revenue.star_monthly_rollup,
    "customer_purchase_span": revenue.customer_purchase_span,
    "approx_monthly_active_customers": revenue.approx_monthly_active_customers,
    "customer_rfm": customer.customer_rfm,
    "customer_value_tiers": customer.customer_value_tiers,
    "customer_cohort_retention": customer.customer_cohort_retention,
    "customer_360": customer.customer_360,
    "ai_adoption": customer.ai_adoption,
    "product_penetration": customer.product_penetration,
    "subscription_health": operations.subscription_health,
    "subscription_renewal_risk": operations.subscription_renewal_risk,
    "support_sla_performance": operations.support_sla_performance,
    "support_resolution_percentiles": operations.support_resolution_percentiles,
    "approx_resolution_percentiles": operations.approx_resolution_percentiles,
    "cloud_finops": operations.cloud_finops,
    "customer_cloud_efficiency": operations.customer_cloud_efficiency,
    "datacenter_operations": operations.datacenter_operations,
    "cloud_sustainability": operations.cloud_sustainability,
    "executive_kpis": advanced.executive_kpis,
    "revenue_at_risk": advanced.revenue_at_risk,
    "business_health_score": advanced.business_health_score,
    "parse_world_bank_payloads": external.parse_world_bank_payloads,
    "parse_weather_payloads": external.parse_weather_payloads,
    "parse_fx_payloads": external.parse_fx_payloads,
    "load_external_facts": external.load_external_facts,
    "fx_exposure": external.fx_exposure,
    "macroeconomic_revenue": external.macroeconomic_revenue,
    "market_opportunity": external.market_opportunity,
    "weather_cloud_correlation": external.weather_cloud_correlation,
    "ingest_landed_batches": ingest.ingest_landed_batches,
    "raw_record_hash": ingest.raw_record_hash,
    "flag_value_audit": ingest.flag_value_audit,
    "incremental_append_raw": ingest.incremental_append_raw,
    "stage_and_quarantine": ingest.stage_and_quarantine,
    "upsert_customer_dimension": ingest.upsert_customer_dimension,
    "load_revenue_fact": ingest.load_revenue_fact,
    "load_subscription_fact": ingest.load_subscription_fact,
    "load_cloud_usage_fact": ingest.load_cloud_usage_fact,
    "load_support_ticket_fact": ingest.load_support_ticket_fact,
    "merge_revenue_corrections": ingest.merge_revenue_corrections,
    "rebuild_cloud_fact_gated": ingest.rebuild_cloud_fact_gated,
    "warehouse_refresh": ingest.warehouse_refresh,
    "dq_rule_results": quality.dq_rule_results,
    "raw_key_integrity": quality.raw_key_integrity,
    "unresolved_dimension_diagnosis": quality.unresolved_dimension_diagnosis,
    "top_unresolved_usage_customers": quality.top_unresolved_usage_customers,
    "orphan_reference_assertions": quality.orphan_reference_assertions,
    "cloud_kpis": dashboard.cloud_kpis,
    "efficiency_band_distribution": dashboard.efficiency_band_distribution,
    "sustainability_relative_band": dashboard.sustainability_relative_band,
    "weather_correlation_long": dashboard.weather_correlation_long,
    "market_executive_picks": dashboard.market_executive_picks,
    "top_revenue_risk_customers": dashboard.top_revenue_risk_customers,
    "top_renewal_risk_subscriptions": dashboard.top_renewal_risk_subscriptions,
    "customer_portfolio_kpis": dashboard.customer_portfolio_kpis,
    "revenue_headline_kpis": dashboard.revenue_headline_kpis,
    "ai_expansion_opportunity": dashboard.ai_expansion_opportunity,
    "risk_band_summary": dashboard.risk_band_summary,
    "segment_summary": dashboard.segment_summary,
    "revenue_concentration": dashboard.revenue_concentration,
    "table_profile": statistics.table_profile,
    "numeric_summary": statistics.numeric_summary,
    "correlation_matrix": statistics.correlation_matrix,
    "correlation_tests": statistics.correlation_tests,
    "iqr_outliers": statistics.iqr_outliers,
    "daily_revenue_zscores": statistics.daily_revenue_zscores,
    "resolution_mean_interval": statistics.resolution_mean_interval,
    "churn_trailing_activity": features.churn_trailing_activity,
    "churn_subscription_state": features.churn_subscription_state,
    "churn_feature_table": features.churn_feature_table,
    "churn_future_target": targets.churn_future_target,
    "current_renewal_target": targets.current_renewal_target,
    "churn_training_split": targets.churn_training_split,
    "churn_model_train": churn.churn_model_train,
    "churn_current_scoring": churn.churn_current_scoring,
    "feature_drift_guard": churn.feature_drift_guard,
    "renewal_risk_classifier": models.renewal_risk_classifier,
    "revenue_risk_regressor": models.revenue_risk_regressor,
    "forecast_features": models.forecast_features,
    "revenue_forecast": models.revenue_forecast,
    "revenue_isolation_anomalies": models.revenue_isolation_anomalies,
    "route_questions": assistant.route_questions,
    "guardrail_tagging": assistant.guardrail_tagging,
    "view_evidence_metrics": assistant.view_evidence_metrics,
    "copilot_context_documents": assistant.copilot_context_documents,
    "report_dataset_pack": report.report_dataset_pack,
    "customer_history": history.customer_history,
    "calendar_activity": history.calendar_activity,
    "merge_subscription_updates": history.merge_subscription_updates,
    "merge_ticket_updates": history.merge_ticket_updates,
    "merge_usage_updates": history.merge_usage_updates,
    "payload_problems": external.payload_problems,
    "churn_scoring_summary": churn.churn_scoring_summary,
    "churn_exposure_by_band": churn.churn_exposure_by_band,
    "anomaly_agreement": models.anomaly_agreement,
    "contract_value_bridge": commercial.contract_value_bridge,
    "revenue_restatement": commercial.revenue_restatement,
    "usage_billing_reconciliation": commercial.usage_billing_reconciliation,
    "next_best_product": commercial.next_best_product,
    "view_value_profile": profiles.view_value_profile,
    "churn_feature_importance": churn.churn_feature_importance,
    "revenue_forecast_metrics": models.revenue_forecast_metrics,
    "renewal_risk_metrics": models.renewal_risk_metrics,
    "churn_backtest": backtest.churn_backtest,
    "customer_feature_history": features.customer_feature_history,
    "fx_rate_audit": external.fx_rate_audit,
    "revenue_subtotals": revenue.revenue_subtotals,
    "support_backlog": trends.support_backlog,
    "constant_currency_growth": trends.constant_currency_growth,
    "revenue_by_historic_segment": trends.revenue_by_historic_segment,
    "customer_survival": trends.customer_survival,
    "customer_lookup": records.customer_lookup,
    "customer_snapshot_features": records.customer_snapshot_features,
    "feed_profile_history": feeds.feed_profile_history,
}

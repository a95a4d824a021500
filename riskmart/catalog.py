"""Catalog of the reporting queries by name, each a function of (spark, data folder)."""

from __future__ import annotations

from riskmart.plans import audits, cards, clusters, customers, models, monitoring, orders, products, validation
from riskmart.streaming import jobs

QUERIES = {
    "card_union": cards.card_union_from,
    "card_cleaning": cards.card_cleaning_from,
    "current_balance_per_account": cards.current_balance_per_account_from,
    "transaction_profile": cards.transaction_profile_from,
    "inactive_cards": cards.inactive_cards_from,
    "trn_percentile_ranks": cards.trn_percentile_ranks_from,
    "party_holdings": cards.party_holdings_from,
    "expiry_waves": cards.expiry_waves_from,
    "party_wave_count": cards.party_wave_count_from,
    "transaction_bands": cards.transaction_bands_from,
    "balance_bands": cards.balance_bands_from,
    "band_matrix": cards.band_matrix_from,
    "party_channel_mix": cards.party_channel_mix_from,
    "wave_segment_summary": cards.wave_segment_summary_from,
    "card_trn_intake": cards.card_trn_intake_from,
    "debit_profile_core": cards.debit_profile_core_from,
    "party_portfolio_summary": cards.party_portfolio_summary_from,
    "order_intake": orders.order_intake_from,
    "order_shop_profile": orders.order_shop_profile_from,
    "order_calendar": orders.order_calendar_from,
    "shop_history": orders.shop_history_from,
    "main_item": orders.main_item_from,
    "category_levels": orders.category_levels_from,
    "score_features": orders.score_features_from,
    "fraud_rating": orders.fraud_rating_from,
    "order_delinquency": orders.order_delinquency_from,
    "delinquency_by_shop": orders.delinquency_by_shop_from,
    "shop_delinquency_trend": orders.shop_delinquency_trend_from,
    "fraud_grade_performance": orders.fraud_grade_performance_from,
    "points_on_order_day": orders.points_on_order_day_from,
    "points_asof_order": orders.points_asof_order_from,
    "latest_points_state": orders.latest_points_state_from,
    "migrated_customers": orders.migrated_customers_from,
    "customer_exposure": orders.customer_exposure_from,
    "goods_category_sales": orders.goods_category_sales_from,
    "approx_order_price_quantiles": orders.approx_order_price_quantiles_from,
    "vintage_delinquency": orders.vintage_delinquency_from,
    "customer_risk_profile": orders.customer_risk_profile_from,
    "telco_score": validation.telco_score_from,
    "geo_score": validation.geo_score_from,
    "validation_stages": validation.validation_stages_from,
    "stage_outcome_funnel": validation.stage_outcome_funnel_from,
    "validator_failure_rates": validation.validator_failure_rates_from,
    "telco_coverage_by_shop": validation.telco_coverage_by_shop_from,
    "geo_segment_risk": validation.geo_segment_risk_from,
    "validator_audit": validation.validator_audit_from,
    "duplicate_row_audit": audits.duplicate_row_audit_from,
    "orphan_references": audits.orphan_references_from,
    "parse_failure_audit": audits.parse_failure_audit_from,
    "debit_extract_audit": audits.debit_extract_audit_from,
    "approx_card_cardinality": audits.approx_card_cardinality_from,
    "approx_trn_amount_quantiles": audits.approx_trn_amount_quantiles_from,
    "validator_run_stream_counts": jobs.validator_run_stream_counts_from,
    "order_intake_stream": jobs.order_intake_stream_from,
    "telco_score_upsert_stream": jobs.telco_score_upsert_stream_from,
    "points_state_upsert_stream": jobs.points_state_upsert_stream_from,
    "shared_contact_clusters": clusters.shared_contact_clusters_from,
    "fraud_ring_report": clusters.fraud_ring_report_from,
    "order_velocity": monitoring.order_velocity_from,
    "score_discrimination": monitoring.score_discrimination_from,
    "delinquency_roll_rates": monitoring.delinquency_roll_rates_from,
    "credit_limit_periods": monitoring.credit_limit_periods_from,
    "contact_risk_spread": customers.contact_risk_spread_from,
    "precheck_conversion": customers.precheck_conversion_from,
    "default_risk_model": models.default_risk_model_from,
    "card_activity_segments": models.card_activity_segments_from,
    "order_mart": products.order_mart_from,
    "validator_mart": products.validator_mart_from,
    "debit_profile": products.debit_profile_from,
    "card_portfolio": products.card_portfolio_from,
    "product_flags": products.product_flags_from,
    "card_contacts": products.card_contacts_from,
    "device_fingerprint": products.device_fingerprint_from,
    "order_state_labels": products.order_state_labels_from,
    "order_customer_identity": products.order_customer_identity_from,
    "order_address_split": products.order_address_split_from,
}

"""Reference SQL (DuckDB dialect) of the queries whose result SQL can state.

Each statement runs over the raw input tables registered as views under their
own names. They are written independently of the Spark code, from the same
definitions, and the tests compare both.
"""

from dropwise.operators import drivers, enrich, profiles, reports, rfm, vendors
from dropwise.sources import feed

ORACLE_SQL: dict[str, str] = {
    "current_shipment_lines": feed.CURRENT_LINES_SQL,
    "load_order_headers": feed.ORDER_HEADERS_SQL,
    "rfm_recency": rfm.RFM_RECENCY_SQL,
    "rfm_frequency": rfm.RFM_FREQUENCY_SQL,
    "rfm_monetary": rfm.RFM_MONETARY_SQL,
    "rfm_customer_ranks": rfm.RFM_CUSTOMER_RANKS_SQL,
    "rfm_score": rfm.RFM_SCORE_SQL,
    "rfm_score_normalized": rfm.RFM_SCORE_NORMALIZED_SQL,
    "zip_rfm": rfm.ZIP_RFM_SQL,
    "zip_rfm_highest": rfm.ZIP_RFM_HIGHEST_SQL,
    "priority_zips": rfm.PRIORITY_ZIPS_SQL,
    "priority_zip_customers": rfm.PRIORITY_ZIP_CUSTOMERS_SQL,
    "fleet_prepare": enrich.FLEET_PREPARE_SQL,
    "rate_card_enrich": enrich.RATE_CARD_ENRICH_SQL,
    "shipment_volume": enrich.SHIPMENT_VOLUME_SQL,
    "shipment_lead_times": enrich.SHIPMENT_LEAD_TIMES_SQL,
    "shipment_distance": enrich.SHIPMENT_DISTANCE_SQL,
    "shipment_incumbent": enrich.SHIPMENT_INCUMBENT_SQL,
    "shipment_baseline_price": enrich.SHIPMENT_BASELINE_PRICE_SQL,
    "delay_split": vendors.DELAY_SPLIT_SQL,
    "company_fault_orders": vendors.COMPANY_FAULT_ORDERS_SQL,
    "company_fault_shipments": vendors.COMPANY_FAULT_SHIPMENTS_SQL,
    "vendor_fault_shipments": vendors.VENDOR_FAULT_SHIPMENTS_SQL,
    "realloc_company_fault": vendors.REALLOC_COMPANY_FAULT_SQL,
    "vendor_choice_counts": vendors.VENDOR_CHOICE_COUNTS_SQL,
    "realloc_vendor_fault": vendors.REALLOC_VENDOR_FAULT_SQL,
    "vendor_allocation": vendors.VENDOR_ALLOCATION_SQL,
    "delayed_order_rollup": drivers.DELAYED_ORDER_ROLLUP_SQL,
    "order_load_sequence": drivers.ORDER_LOAD_SEQUENCE_SQL,
    "fleet_capacity_ladder": drivers.FLEET_CAPACITY_LADDER_SQL,
    "driver_match": drivers.DRIVER_MATCH_SQL,
    "driver_hub_rank": drivers.DRIVER_HUB_RANK_SQL,
    "driver_hub_handoff": drivers.DRIVER_HUB_HANDOFF_SQL,
    "final_allocation": drivers.FINAL_ALLOCATION_SQL,
    "drivers_per_hub_day": drivers.DRIVERS_PER_HUB_DAY_SQL,
    "allocation_reconciliation": drivers.ALLOCATION_RECONCILIATION_SQL,
    "daily_driver_counts": drivers.DAILY_DRIVER_COUNTS_SQL,
    "priority_zip_shipments": reports.PRIORITY_ZIP_SHIPMENTS_SQL,
    "zip_cost_savings": reports.ZIP_COST_SAVINGS_SQL,
    "top_delayed_skus": reports.TOP_DELAYED_SKUS_SQL,
    "delay_by_product_type": reports.DELAY_BY_PRODUCT_TYPE_SQL,
    "zip_delay_spend_share": reports.ZIP_DELAY_SPEND_SHARE_SQL,
    "zip_company_delay": reports.ZIP_COMPANY_DELAY_SQL,
    "cost_per_order_summary": reports.COST_PER_ORDER_SUMMARY_SQL,
    "hub_delay_summary": profiles.HUB_DELAY_SUMMARY_SQL,
    "zip_delay_summary": profiles.ZIP_DELAY_SUMMARY_SQL,
    "lane_volume_matrix": profiles.LANE_VOLUME_MATRIX_SQL,
    "lane_offer_coverage": profiles.LANE_OFFER_COVERAGE_SQL,
    "lead_time_reliability": profiles.LEAD_TIME_RELIABILITY_SQL,
    "vendor_scorecard": profiles.VENDOR_SCORECARD_SQL,
    "vendor_volume_shift": profiles.VENDOR_VOLUME_SHIFT_SQL,
    "feed_correction_audit": profiles.FEED_CORRECTION_AUDIT_SQL,
    "order_delay_consistency": profiles.ORDER_DELAY_CONSISTENCY_SQL,
}

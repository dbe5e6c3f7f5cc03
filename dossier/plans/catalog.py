"""Every query of the library by name, for the command line and the tests."""

from __future__ import annotations

from dossier.plans import addresses, documents, feeds, history, jobs, parties, profiling, quality, records, screening
from dossier.streaming import dormancy, takeovers

QUERIES = {
    "customer_accounts": documents.customer_accounts_at,
    "customer_account_pairs": documents.customer_account_pairs_at,
    "account_stats": documents.account_stats_at,
    "customer_documents": documents.customer_documents_at,
    "screen_country": documents.screen_country_at,
    "flagged_customers": documents.flagged_customers_at,
    "flagged_count": documents.flagged_count_at,
    "document_flat": documents.document_flat_at,
    "preview_documents": documents.preview_documents_at,
    "flagged_exposure": documents.flagged_exposure_at,
    "account_count_histogram": documents.account_count_histogram_at,
    "top_customers_by_balance": documents.top_customers_by_balance_at,
    "watchlist_screening": screening.watchlist_screening_at,
    "watchlist_counts": screening.watchlist_counts_at,
    "watchlist_exposure": screening.watchlist_exposure_at,
    "multi_country_customers": screening.multi_country_customers_at,
    "country_exposure": screening.country_exposure_at,
    "parse_addresses": addresses.parse_addresses_at,
    "address_tokens": addresses.address_tokens_at,
    "widen_address": addresses.widen_address_at,
    "address_feed_parse_null": addresses.address_feed_parse_null_at,
    "invalid_addresses": addresses.invalid_addresses_at,
    "address_shifted_fields": addresses.address_shifted_fields_at,
    "country_variants": addresses.country_variants_at,
    "city_summary": addresses.city_summary_at,
    "customers_sharing_address": addresses.customers_sharing_address_at,
    "linked_customer_groups": addresses.linked_customer_groups_at,
    "free_text_address_parse": addresses.free_text_address_parse_at,
    "orphan_accounts": quality.orphan_accounts_at,
    "orphan_addresses": quality.orphan_addresses_at,
    "customers_without_children": quality.customers_without_children_at,
    "duplicate_customer_ids": quality.duplicate_customer_ids_at,
    "repeated_rows": quality.repeated_rows_at,
    "balance_bands": profiling.balance_bands_at,
    "balance_cast": profiling.balance_cast_at,
    "approx_balance_quantiles": profiling.approx_balance_quantiles_at,
    "approx_distinct_customers_per_country": profiling.approx_distinct_customers_per_country_at,
    "approx_top_account_holders": profiling.approx_top_account_holders_at,
    "job_customer_accounts": jobs.job_customer_accounts_at,
    "job_customer_documents": jobs.job_customer_documents_at,
    "job_scoring": jobs.job_scoring_at,
    "job_customer_model": jobs.job_customer_model_at,
    "chain_rerun": jobs.chain_rerun_at,
    "single_file_write": jobs.single_file_write_at,
    "account_balance_asof": feeds.account_balance_asof_at,
    "flag_changes": feeds.flag_changes_at,
    "incremental_documents_refresh": feeds.incremental_documents_refresh_at,
    "feed_dedup": feeds.feed_dedup_at,
    "feed_validate_quarantine": feeds.feed_validate_quarantine_at,
    "account_state_upsert": feeds.account_state_upsert_at,
    "stream_customer_totals": feeds.stream_customer_totals_at,
    "feed_window_counts": feeds.feed_window_counts_at,
    "stream_address_screening": feeds.stream_address_screening_at,
    "address_state_upsert": feeds.address_state_upsert_at,
    "typed_accounts": records.typed_accounts_at,
    "record_statistics": records.record_statistics_at,
    "customer_records": records.customer_records_at,
    "parent_records": records.parent_records_at,
    "accounts_by_customer": records.accounts_by_customer_at,
    "addresses_by_customer": records.addresses_by_customer_at,
    "address_country_matches": records.address_country_matches_at,
    "account_address_pairs": records.account_address_pairs_at,
    "flagged_documents": records.flagged_documents_at,
    "customer_model": records.customer_model_at,
    "customer_risk_score": screening.customer_risk_score_at,
    "input_quality_report": quality.input_quality_report_at,
    "address_history": feeds.address_history_at,
    "document_changes": feeds.document_changes_at,
    "masked_documents": documents.masked_documents_at,
    "case_files": parties.case_files_at,
    "dormant_accounts": dormancy.dormant_accounts_at,
    "takeover_alerts": takeovers.takeover_alerts_at,
    "risk_distance": addresses.risk_distance_at,
    "party_screening": parties.party_screening_at,
    "entity_documents": parties.entity_documents_at,
    "balance_history": history.balance_history_at,
    "exposure_periods": history.exposure_periods_at,
    "daily_changes": history.daily_changes_at,
    "peer_balance_outliers": screening.peer_balance_outliers_at,
}

"""Job names for the command line: each maps to a function of (spark, data_dir)."""

from __future__ import annotations

from ledgerloom.plans import (
    change_log,
    checks,
    cursors,
    document_store,
    exports,
    features,
    forecasting,
    history,
    holdings,
    listings,
    loads,
    merged_collection,
    monthly,
    newest_first,
    regression,
    reports,
    requests,
    segments,
    sketches,
)

JOBS = {
    # loads and normalised tables
    "load_documents": loads.load_documents,
    "replace_load": loads.replace_load,
    "load_lineage_check": loads.load_lineage_check,
    "normalize_accounts": loads.normalize_accounts,
    "normalize_account_products": loads.normalize_account_products,
    "normalize_transactions": loads.normalize_transactions,
    "normalize_trade_lines": loads.normalize_trade_lines,
    "rebuild_documents": loads.rebuild_documents,
    # change exports
    "parse_extended_json": exports.parse_extended_json,
    "quarantine_export_lines": exports.quarantine_export_lines,
    "merge_export_batches": merged_collection.merge_export_batches,
    "merge_trade_batches": merged_collection.merge_trade_batches,
    "schema_drift_columns": exports.schema_drift_columns,
    # example collections and cursors
    "incremental_comments_load": cursors.incremental_comments_load,
    "falling_cursor_comments": cursors.falling_cursor_comments,
    "backfill_comments_window": cursors.backfill_comments_window,
    "cursor_high_water_mark": cursors.cursor_high_water_mark,
    "pending_document_count": cursors.pending_document_count,
    "movies_merge_since": cursors.movies_merge_since,
    "filtered_projection_scan": cursors.filtered_projection_scan,
    "cursor_ordered_limited_scan": cursors.cursor_ordered_limited_scan,
    "database_scan": cursors.database_scan,
    "schema_enforced_scan": cursors.schema_enforced_scan,
    "append_load_listings": listings.append_load_listings,
    "flatten_listings": listings.flatten_listings,
    "listing_reviews_child": listings.listing_reviews_child,
    "listing_amenities_child": listings.listing_amenities_child,
    # reports
    "clean_trades": reports.clean_trades,
    "daily_stock_summary": reports.daily_stock_summary,
    "monthly_stock_summary": reports.monthly_stock_summary,
    "top_sold_stocks": reports.top_sold_stocks,
    "top_bought_stocks": reports.top_bought_stocks,
    "stock_volume_by_side": reports.stock_volume_by_side,
    "volume_labels": reports.volume_labels,
    "account_products": reports.account_products,
    "product_account_counts": reports.product_account_counts,
    "product_limit_stats": reports.product_limit_stats,
    "top_products": reports.top_products,
    "daily_trade_counts": reports.daily_trade_counts,
    "refresh_summary_months": monthly.refresh_summary_months,
    "summary_csv_export": monthly.summary_csv_export,
    "monthly_report_run": monthly.monthly_report_run,
    # checks and sketches
    "shared_account_ids": checks.shared_account_ids,
    "orphan_buckets": checks.orphan_buckets,
    "accounts_without_trades": checks.accounts_without_trades,
    "bucket_count_check": checks.bucket_count_check,
    "snapshot_duplicates": checks.snapshot_duplicates,
    "trade_line_validation": checks.trade_line_validation,
    "approx_symbol_accounts": sketches.approx_symbol_accounts,
    "approx_daily_active_accounts": sketches.approx_daily_active_accounts,
    "approx_price_quantiles": sketches.approx_price_quantiles,
    "approx_top_symbols": sketches.approx_top_symbols,
    # models
    "account_features": features.account_features,
    "account_features_per_account": features.account_features_per_account,
    "scaled_account_features": features.scaled_account_features,
    "elbow_curve": segments.elbow_curve,
    "account_segments": segments.account_segments,
    "account_segments_per_account": segments.account_segments_per_account,
    "segment_profiles": segments.segment_profiles,
    "regression_features": regression.regression_features,
    "holdout_assignment": regression.holdout_assignment,
    "regression_time_holdout": regression.regression_time_holdout,
    "regression_random_holdout": regression.regression_random_holdout,
    "regression_holdout_predictions": regression.regression_holdout_predictions,
    "regression_by_symbol": regression.regression_by_symbol,
    # forecasts and requests
    "daily_trade_forecast": forecasting.daily_trade_forecast,
    "forecast_calendar": forecasting.forecast_calendar,
    "forecast_components": forecasting.forecast_components,
    "symbol_daily_forecasts": forecasting.symbol_daily_forecasts,
    "request_feed": requests.request_feed,
    "parse_requests": requests.parse_requests,
    "request_quarantine": requests.request_quarantine,
    "forecast_per_request": requests.forecast_per_request,
    # holdings, histories and scans over time
    "account_positions": holdings.account_positions,
    "portfolio_history": holdings.portfolio_history,
    "account_churn": holdings.account_churn,
    "symbol_price_drift": holdings.symbol_price_drift,
    "account_history": history.account_history,
    "export_batch_lag": history.export_batch_lag,
    "forecast_backtest": forecasting.forecast_backtest,
    "nested_projection_scan": listings.nested_projection_scan,
    "newest_first_load": newest_first.newest_first_load,
    "load_document_store": document_store.load_document_store,
    "customer_overview": document_store.customer_overview,
    "cursor_row_orders": cursors.cursor_row_orders,
    "realised_gains": holdings.realised_gains,
    "document_change_log": change_log.document_change_log,
}

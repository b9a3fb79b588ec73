"""Registry of all jobs, keyed by name."""

from tidetable.plans.audit import (
    activity,
    anomalies,
    arrival_windows,
    deletes,
    ingest,
    lateness,
    revisions,
    sketches,
    throughput,
    two_feeds,
)
from tidetable.plans.browser import history, models, streams
from tidetable.plans.feeds import health
from tidetable.plans.orders import (
    baskets,
    customers,
    database,
    deliveries,
    exports,
    pricing,
    quality,
    tags,
    vendors,
)
from tidetable.plans.scores import estimates, reports

JOBS = {
    job.__name__: job
    for job in (
        customers.order_preview,
        customers.orders_sorted_first_five,
        customers.customer_product_first_five,
        customers.customer_product_report,
        customers.customer_quantity_and_rate,
        customers.customer_favourite_product,
        customers.customer_running_value,
        baskets.products_bought_together,
        database.customer_summary_database_load,
        deliveries.order_file_report,
        deliveries.order_file_load,
        deliveries.order_file_upsert,
        deliveries.order_corrections,
        deliveries.customer_summary_upsert_stream,
        deliveries.order_stream_enrichment,
        exports.mouse_orders_csv_export,
        exports.orders_delimited_export,
        exports.product_list_text_export,
        exports.daily_product_totals,
        pricing.order_totals,
        pricing.enhanced_sales_view,
        pricing.orders_in_date_range,
        pricing.order_net_values,
        quality.order_quality_report,
        tags.customer_tags,
        tags.tag_order_summary,
        vendors.product_vendor_quantities,
        vendors.vendor_item_counts,
        vendors.vendor_product_counts,
        vendors.vendor_monthly_net_value,
        vendors.vendor_top_customers,
        estimates.student_adjusted_averages,
        estimates.missing_test_score_estimates,
        reports.physics_totals,
        reports.student_transcript,
        reports.student_average_scores,
        reports.student_score_report,
        reports.subject_score_summary,
        reports.subject_score_ranks,
        history.browser_visits,
        history.concurrent_visits,
        history.browser_funnel,
        history.action_transitions,
        history.action_duration_summary,
        history.approx_action_duration_quantiles,
        models.logout_chance_by_action,
        models.next_action_prediction,
        streams.browser_file_ingest,
        streams.browser_action_counts,
        streams.browser_action_durations,
        activity.audit_running_duration,
        activity.customer_activity_totals,
        activity.customer_activity_changelog,
        activity.customer_activity_netted_changelog,
        activity.user_activity_histogram,
        anomalies.unusual_audit_users,
        anomalies.audit_history_outbursts,
        arrival_windows.audit_sliding_summary,
        arrival_windows.audit_user_sessions,
        arrival_windows.user_counts_by_arrival,
        arrival_windows.user_changes_tumbling,
        arrival_windows.user_changes_sliding_to_topic,
        arrival_windows.busiest_user_per_minute,
        arrival_windows.audit_wall_clock_windows,
        deletes.audit_delete_alerts,
        deletes.delete_alerts_in_event_order,
        deletes.delete_browser_context,
        ingest.audit_file_ingest,
        ingest.audit_topic_ingest,
        ingest.audit_topic_live_tail,
        ingest.audit_drop_redeliveries,
        ingest.audit_files_to_topic,
        lateness.audit_late_records,
        lateness.audit_event_counts_to_topic,
        lateness.audit_count_corrections,
        lateness.user_counts_by_event_time,
        lateness.audit_counts_by_observed_watermark,
        lateness.audit_lateness_profile,
        revisions.audit_daily_rollup,
        revisions.audit_event_time_sessions,
        sketches.approx_active_users,
        sketches.approx_heavy_users,
        throughput.audit_counts_to_files,
        throughput.audit_branch_counts,
        throughput.audit_split_and_merge,
        two_feeds.audit_feed_window_join,
        two_feeds.audit_feeds_user_totals,
        two_feeds.browser_audit_window_activity,
        health.feed_reject_summary,
        health.feed_silences,
    )
}

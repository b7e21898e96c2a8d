"""Every load, report and stream by name.

A job is a function of a session and a folder of source tables that returns a DataFrame. One that
stores or publishes something takes a ``warehouse`` too, and uses a temporary one without it.
"""

from tillroll.analytics import daily, distinct, growth, order_values, rankings, totals
from tillroll.charts import payloads, regions, sales
from tillroll.models import forecast, imputation, segments
from tillroll.monitoring import dependencies, reliability, runs, schedules, usage
from tillroll.plans import (
    archive,
    backfill,
    catalog_loads,
    consolidation,
    corrections,
    custom_task,
    environments,
    extract,
    ingest,
    month_ends,
    publishing,
    restatement,
    transform,
    validation,
    visualize,
)
from tillroll.plans.daily import daily_etl_resume, daily_etl_run
from tillroll.quality import (
    delivery,
    duplicates,
    outliers,
    profiles,
    reconciliation,
    spellings,
)
from tillroll.streaming import corrections as live_corrections
from tillroll.streaming import ingest as live_ingest
from tillroll.streaming import sessions as live_sessions
from tillroll.streaming import totals as live_totals

JOBS = {
    job.__name__: job
    for job in (
        daily_etl_run,
        extract.extract_transactions,
        extract.extract_window,
        transform.transform_sales_summary,
        transform.sales_metrics,
        transform.region_rollup,
        visualize.publish_sales_dashboard,
        validation.validate_transactions,
        validation.clean_validate_summarize,
        validation.gated_batch_load,
        ingest.ingest_csv_exports,
        ingest.ingest_json_exports,
        ingest.evolve_raw_schema,
        ingest.star_schema_extract,
        consolidation.consolidate_source_systems,
        corrections.merge_corrections,
        corrections.refresh_summary_from_changes,
        corrections.transaction_version_history,
        month_ends.month_end_summaries,
        restatement.restate_late_days,
        environments.compare_environment_summaries,
        environments.development_sample,
        sales.region_bar_points,
        sales.category_pie_slices,
        sales.daily_revenue_line,
        sales.monthly_revenue_chart,
        sales.publish_trend_dashboard,
        regions.publish_region_dashboards,
        payloads.chart_spec_gaps,
        payloads.publish_latest_charts,
        payloads.published_chart_points,
        duplicates.dedupe_transactions,
        spellings.label_variants,
        profiles.raw_column_profile,
        profiles.export_schema_drift,
        delivery.missing_day_gaps,
        delivery.arrival_lag_profile,
        outliers.order_value_outliers,
        reconciliation.revenue_reconciliation,
        totals.sales_subtotals,
        totals.category_quarter_crosstab,
        totals.category_tree_rollup,
        rankings.top_categories_per_region,
        rankings.revenue_concentration,
        rankings.approx_best_sellers,
        growth.monthly_region_growth,
        growth.price_volume_bridge,
        growth.revenue_trend_fit,
        daily.rolling_region_revenue,
        daily.daily_revenue_alerts,
        order_values.order_value_percentiles,
        order_values.approx_order_value_quantiles,
        order_values.regional_price_index,
        distinct.approx_distinct_transactions,
        forecast.forecast_region_revenue,
        imputation.estimate_missing_revenue,
        imputation.suggest_missing_category,
        segments.region_segments,
        runs.parse_run_reports,
        runs.reconcile_run_counts,
        runs.execution_cost_report,
        reliability.task_reliability_report,
        reliability.stale_dashboards,
        dependencies.task_dependency_levels,
        dependencies.failed_task_rerun_set,
        dependencies.premature_task_starts,
        schedules.missed_scheduled_runs,
        usage.hourly_compute_usage,
    )
}

# Each of these plays a scheduled or continuous job through from empty storage, always in a
# temporary warehouse, to show what it would make of a data folder.
TRIAL_RUNS = {
    job.__name__: job
    for job in (
        daily_etl_resume,
        extract.incremental_day_load,
        backfill.backfill_daily_summary,
        archive.archive_old_loads,
        catalog_loads.catalog_table_replace,
        publishing.publish_to_addresses,
        custom_task.custom_task_run,
        live_ingest.stream_ingest_transactions,
        live_ingest.stream_drop_repeats,
        live_totals.stream_sales_summary,
        live_totals.stream_hourly_intake,
        live_totals.stream_live_dashboard,
        live_sessions.stream_feed_sessions,
        live_corrections.stream_apply_corrections,
        live_corrections.stream_match_corrections,
    )
}

_FEED = "raw_transactions"
_CHANGES = "transaction_changes"

# The function that starts each stream, and the source tables that it reads.
STREAMS = {
    "ingest": (live_ingest.start_ingest, _FEED),
    "drop-repeats": (live_ingest.start_dropping_repeats, _FEED),
    "summary": (live_totals.start_summary, _FEED),
    "hourly-intake": (live_totals.start_hourly_intake, _FEED),
    "live-dashboard": (live_totals.start_live_dashboard, _FEED),
    "feed-sessions": (live_sessions.start_feed_sessions, _FEED),
    "apply-corrections": (live_corrections.start_applying_corrections, _CHANGES),
    "match-corrections": (live_corrections.start_matching_corrections, _FEED, _CHANGES),
}

"""Job registry. Each job takes a SparkSession and a source location, and returns a DataFrame."""

from tallyhouse.incremental.finance import (
    incremental_financial_overview,
    load_finance_files,
    replace_finance_files,
)
from tallyhouse.incremental.history import account_history
from tallyhouse.incremental.marts import (
    incremental_customer_360,
    incremental_product_feedback,
)
from tallyhouse.incremental.merges import (
    merge_account_changes,
    merge_feedback_changes,
    merge_issue_changes,
)
from tallyhouse.learning.forecast import revenue_forecast, revenue_forecast_backtest
from tallyhouse.learning.lapse import account_lapse_model
from tallyhouse.learning.ratings import product_rating_model
from tallyhouse.learning.resolution import resolution_time_model
from tallyhouse.learning.segments import customer_segments
from tallyhouse.learning.sentiment import comment_sentiment_model
from tallyhouse.learning.themes import comment_themes
from tallyhouse.marts.customers import customer_feedback_summary, user_session_summary
from tallyhouse.marts.engineering import (
    approx_assignee_median,
    assignee_issue_summary,
    team_benchmarks,
)
from tallyhouse.plans.release import gated_publish, open_mart_release
from tallyhouse.plans.runs import (
    downstream_rebuild,
    full_build,
    mapped_source_build,
    single_mart_build,
    staging_build,
    tagged_build,
)
from tallyhouse.plans.tables import (
    clean_accounts,
    clean_feedback,
    clean_financials,
    clean_issues,
    clean_sessions,
    customer_360,
    engineering_health,
    financial_overview,
    product_feedback,
    revenue_vs_sentiment,
)
from tallyhouse.quality.duplicates import (
    assignee_name_variants,
    duplicate_accounts,
    mistyped_customer_ids,
)
from tallyhouse.quality.marts import check_not_null, check_unique, mart_checks
from tallyhouse.quality.quarantine import feedback_quarantine
from tallyhouse.quality.reconciliation import finance_reconciliation
from tallyhouse.quality.sources import (
    approx_source_profile,
    daily_sync_volume,
    orphan_references,
    source_freshness,
    source_key_checks,
)
from tallyhouse.quality.tokens import token_leak_audit
from tallyhouse.reports.customers import (
    account_family_health,
    account_family_roots,
    customer_360_changes,
    customer_sentiment_history,
    health_by_segment,
    health_tier_moves,
    owner_risk_worklist,
)
from tallyhouse.reports.engagement import (
    approx_rolling_active_users,
    peak_concurrent_sessions,
    sessions_before_feedback,
    sign_in_retention,
)
from tallyhouse.reports.engineering import (
    daily_issue_backlog,
    estimate_accuracy,
    issue_tree_rollup,
    open_issue_aging,
    project_engineering_health,
    weekly_assignee_throughput,
)
from tallyhouse.reports.finance import (
    finance_without_reuploads,
    financial_year_to_date,
    revenue_sentiment_correlation,
    unit_monthly_results,
)
from tallyhouse.reports.history import (
    customer_health_backfill,
    feedback_by_historic_owner,
)
from tallyhouse.reports.products import (
    approx_unique_reviewers,
    product_feedback_by_industry,
    product_sentiment_trend,
)
from tallyhouse.staging.accounts import account_custom_fields
from tallyhouse.staging.feedback import latest_feedback_submissions
from tallyhouse.staging.sessions import session_start_times
from tallyhouse.streaming.feedback import (
    stream_clean_feedback,
    stream_monthly_sentiment,
    stream_negative_feedback_alerts,
)
from tallyhouse.streaming.health import stream_customer_health
from tallyhouse.streaming.issues import (
    stream_assignee_workload,
    stream_issue_transitions,
)
from tallyhouse.streaming.sessions import stream_active_sessions, stream_hourly_sign_ins
from tallyhouse.streaming.sync import stream_sync_lag

JOBS = {
    job.__name__: job
    for job in (
        full_build,
        staging_build,
        single_mart_build,
        tagged_build,
        downstream_rebuild,
        mapped_source_build,
        gated_publish,
        open_mart_release,
        customer_360,
        product_feedback,
        financial_overview,
        revenue_vs_sentiment,
        engineering_health,
        clean_accounts,
        clean_feedback,
        clean_sessions,
        clean_issues,
        clean_financials,
        session_start_times,
        account_custom_fields,
        latest_feedback_submissions,
        customer_feedback_summary,
        user_session_summary,
        assignee_issue_summary,
        team_benchmarks,
        approx_assignee_median,
        mart_checks,
        source_freshness,
        check_unique,
        check_not_null,
        source_key_checks,
        orphan_references,
        feedback_quarantine,
        finance_reconciliation,
        token_leak_audit,
        approx_source_profile,
        duplicate_accounts,
        assignee_name_variants,
        mistyped_customer_ids,
        daily_sync_volume,
        merge_account_changes,
        merge_feedback_changes,
        merge_issue_changes,
        load_finance_files,
        replace_finance_files,
        account_history,
        incremental_product_feedback,
        incremental_customer_360,
        incremental_financial_overview,
        stream_clean_feedback,
        stream_active_sessions,
        stream_customer_health,
        stream_monthly_sentiment,
        stream_assignee_workload,
        stream_negative_feedback_alerts,
        stream_issue_transitions,
        stream_hourly_sign_ins,
        stream_sync_lag,
        health_tier_moves,
        health_by_segment,
        owner_risk_worklist,
        customer_sentiment_history,
        product_sentiment_trend,
        product_feedback_by_industry,
        sessions_before_feedback,
        sign_in_retention,
        peak_concurrent_sessions,
        account_family_roots,
        account_family_health,
        financial_year_to_date,
        finance_without_reuploads,
        revenue_sentiment_correlation,
        project_engineering_health,
        daily_issue_backlog,
        weekly_assignee_throughput,
        open_issue_aging,
        estimate_accuracy,
        issue_tree_rollup,
        approx_unique_reviewers,
        approx_rolling_active_users,
        unit_monthly_results,
        customer_360_changes,
        customer_health_backfill,
        feedback_by_historic_owner,
        comment_sentiment_model,
        resolution_time_model,
        account_lapse_model,
        product_rating_model,
        customer_segments,
        revenue_forecast,
        comment_themes,
        revenue_forecast_backtest,
    )
}

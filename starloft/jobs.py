"""Registry of batch jobs by layer and by name, used by the CLI and schedulers."""

from starloft.plans.analysis.dependencies import (
    dependency_violations,
    discover_dependencies,
)
from starloft.plans.analysis.estimates import (
    approx_column_profile,
    approx_distinct_customers,
    approx_heavy_keys,
    approx_order_value_quantiles,
)
from starloft.plans.analysis.profiles import (
    describe_sales_measures,
    measure_correlations,
    order_value_histogram,
    profile_sales_columns,
    value_frequencies,
)
from starloft.plans.dashboards.customers import (
    cohort_retention,
    customer_rfm_scores,
    rolling_active_customers,
    tier_revenue_then_and_now,
)
from starloft.plans.dashboards.extracts import (
    export_dashboard_extract,
    sample_orders_for_extract,
)
from starloft.plans.dashboards.operations import drill_across_dashboard
from starloft.plans.dashboards.products import (
    product_abc_classes,
    products_bought_together,
    top_products,
)
from starloft.plans.dashboards.revenue import (
    daily_revenue_trend,
    dashboard_headline_metrics,
    geography_rollup,
    revenue_change_breakdown,
    revenue_crosstab,
    year_over_year_metrics,
)
from starloft.plans.dashboards.star_views import slice_sales_star
from starloft.plans.end_to_end import run_warehouse_end_to_end
from starloft.plans.erasure import apply_erasure_requests
from starloft.plans.marts.carriers import carrier_mart
from starloft.plans.marts.finance import local_currency_revenue, revenue_restatements
from starloft.plans.marts.monthly import build_sales_mart
from starloft.plans.marts.order_system import normalized_tables_to_mart
from starloft.plans.marts.planning import sales_plan_attainment
from starloft.plans.marts.sales import (
    customer_mart,
    gross_margin_mart,
    product_mart,
    supplier_mart,
)
from starloft.plans.metadata.documentation import (
    build_data_dictionary,
    document_etl_mappings,
    document_warehouse_schema,
)
from starloft.plans.metadata.monitoring import (
    load_critical_path,
    load_duration_stats,
    load_failure_streaks,
    load_status_dashboard,
    table_freshness,
    table_lineage_impact,
)
from starloft.plans.models.customers import cluster_customers, predict_customer_churn
from starloft.plans.models.forecast import forecast_daily_orders
from starloft.plans.models.products import (
    predict_line_returns,
    suggest_product_categories,
)
from starloft.plans.nds.backfill import resume_interrupted_load
from starloft.plans.nds.customers import load_customers_to_nds
from starloft.plans.nds.exchange_rates import load_exchange_rates
from starloft.plans.nds.lines import upsert_csv_into_nds
from starloft.plans.nds.sales import normalize_sales_to_nds
from starloft.plans.nds.tracking import load_tracking_api_to_nds
from starloft.plans.nightly import (
    integrate_sources_into_star,
    refresh_marts_incrementally,
    refresh_warehouse,
    withdraw_csv_delivery,
)
from starloft.plans.quality.anomalies import (
    api_schema_drift,
    daily_volume_anomalies,
    price_outliers,
)
from starloft.plans.quality.deliveries import arrival_delays, resent_files
from starloft.plans.quality.keys import (
    duplicate_keys,
    orphan_references,
    similar_customer_pairs,
)
from starloft.plans.quality.reconciliation import (
    reconcile_layers,
    reconcile_order_totals,
)
from starloft.plans.quality.releases import release_quarantined_lines
from starloft.plans.quality.rules import quarantine_sales_lines, run_data_quality_layer
from starloft.plans.staging.archive import archive_and_compact_staging
from starloft.plans.staging.deliveries import (
    analyse_csv_dataset,
    load_csv_to_staging,
    quarantine_csv_records,
)
from starloft.plans.staging.feeds import clean_customer_records, deduplicate_sales_lines
from starloft.plans.staging.file_loads import record_file_loads
from starloft.plans.star.catalogue import (
    detect_product_changes,
    product_price_history,
    product_tag_bridge,
)
from starloft.plans.star.customer_links import repair_late_customer_changes
from starloft.plans.star.dimensions import (
    customer_history,
    date_dimension,
    inferred_customer_members,
    product_dimension,
    status_dimension_keys,
)
from starloft.plans.star.facts import (
    allocate_shipping_fees,
    daily_backlog_snapshot,
    order_fulfilment_fact,
)
from starloft.plans.star.hierarchies import (
    category_tree_revenue,
    supplier_ultimate_owners,
)
from starloft.plans.star.identities import (
    golden_customer_records,
    resolve_customer_identities,
)
from starloft.plans.star.incremental_fact import refresh_fact_incrementally
from starloft.plans.star.sales_star import build_star_schema

JOBS_BY_LAYER = {
    "all layers": (
        run_warehouse_end_to_end,
        refresh_warehouse,
        integrate_sources_into_star,
        refresh_marts_incrementally,
        withdraw_csv_delivery,
        apply_erasure_requests,
    ),
    "staging": (
        load_csv_to_staging,
        quarantine_csv_records,
        analyse_csv_dataset,
        clean_customer_records,
        deduplicate_sales_lines,
        record_file_loads,
        archive_and_compact_staging,
    ),
    "analysis": (
        discover_dependencies,
        dependency_violations,
        approx_column_profile,
        approx_distinct_customers,
        approx_order_value_quantiles,
        approx_heavy_keys,
        profile_sales_columns,
        describe_sales_measures,
        value_frequencies,
        order_value_histogram,
        measure_correlations,
    ),
    "nds": (
        resume_interrupted_load,
        load_customers_to_nds,
        load_exchange_rates,
        upsert_csv_into_nds,
        normalize_sales_to_nds,
        load_tracking_api_to_nds,
    ),
    "star": (
        detect_product_changes,
        product_price_history,
        product_tag_bridge,
        repair_late_customer_changes,
        date_dimension,
        status_dimension_keys,
        customer_history,
        inferred_customer_members,
        product_dimension,
        order_fulfilment_fact,
        daily_backlog_snapshot,
        allocate_shipping_fees,
        category_tree_revenue,
        supplier_ultimate_owners,
        resolve_customer_identities,
        golden_customer_records,
        refresh_fact_incrementally,
        build_star_schema,
    ),
    "marts": (
        carrier_mart,
        local_currency_revenue,
        revenue_restatements,
        normalized_tables_to_mart,
        build_sales_mart,
        product_mart,
        customer_mart,
        supplier_mart,
        gross_margin_mart,
        sales_plan_attainment,
    ),
    "dashboards": (
        customer_rfm_scores,
        cohort_retention,
        rolling_active_customers,
        tier_revenue_then_and_now,
        export_dashboard_extract,
        sample_orders_for_extract,
        top_products,
        product_abc_classes,
        products_bought_together,
        dashboard_headline_metrics,
        geography_rollup,
        daily_revenue_trend,
        year_over_year_metrics,
        revenue_crosstab,
        revenue_change_breakdown,
        slice_sales_star,
        drill_across_dashboard,
    ),
    "quality": (
        price_outliers,
        daily_volume_anomalies,
        api_schema_drift,
        resent_files,
        arrival_delays,
        duplicate_keys,
        orphan_references,
        similar_customer_pairs,
        reconcile_layers,
        reconcile_order_totals,
        run_data_quality_layer,
        quarantine_sales_lines,
        release_quarantined_lines,
    ),
    "metadata": (
        build_data_dictionary,
        document_warehouse_schema,
        document_etl_mappings,
        load_status_dashboard,
        load_duration_stats,
        table_freshness,
        load_failure_streaks,
        table_lineage_impact,
        load_critical_path,
    ),
    "models": (
        cluster_customers,
        predict_customer_churn,
        forecast_daily_orders,
        predict_line_returns,
        suggest_product_categories,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_LAYER.values() for job in jobs}

"""Re-exports all jobs. Each is called as ``job(spark, source, **options)``."""

from boardwright.plans.branches.activity import monthly_deploy_activity
from boardwright.plans.branches.merges import merge_dry_run
from boardwright.plans.branches.previews import (
    preview_comment_pages,
    preview_comments,
    stale_previews,
)
from boardwright.plans.branches.relations import (
    branch_collisions,
    contested_folders,
    stacked_branch_roots,
)
from boardwright.plans.breakdowns.baskets import product_pairs
from boardwright.plans.breakdowns.cube import revenue_cube
from boardwright.plans.breakdowns.discounts import discount_impact, discount_response
from boardwright.plans.breakdowns.rankings import (
    order_value_percentiles,
    product_revenue_ranking,
    top_products_by_country,
)
from boardwright.plans.dashboard.panels import (
    category_revenue,
    monthly_revenue,
    sales_dashboard,
    sales_kpis,
)
from boardwright.plans.dashboard.tiles import country_kpi_tiles, order_totals
from boardwright.plans.estimates.sampling import sampled_dashboard_preview
from boardwright.plans.estimates.sketches import (
    approx_country_kpis,
    approx_frequent_products,
    approx_order_value_quantiles,
    approx_trailing_products,
)
from boardwright.plans.lineage.columns import (
    report_column_lineage,
    share_column_usage,
    studio_column_lineage,
)
from boardwright.plans.lineage.comparison import preview_result_changes
from boardwright.plans.lineage.execution import run_report_queries, run_studio_queries
from boardwright.plans.lineage.shares import (
    repoint_share,
    report_share_groups,
    resolve_table_references,
    share_usage,
)
from boardwright.plans.loading.corrections import merge_order_corrections
from boardwright.plans.loading.deliveries import (
    cast_line_keys,
    join_staged_lines,
    load_staged_lines,
)
from boardwright.plans.loading.marts import build_sales_fact, refresh_revenue_summary
from boardwright.plans.models.categories import predict_product_category
from boardwright.plans.models.forecast import forecast_category_revenue
from boardwright.plans.models.seasons import product_season_segments
from boardwright.plans.publishing.export import export_reports
from boardwright.plans.publishing.manifest_ids import fill_manifest_ids
from boardwright.plans.publishing.publish import (
    delete_previews,
    publish_changed_reports,
    publish_previews,
    publish_reports,
)
from boardwright.plans.publishing.registration import deploy_registered_folders
from boardwright.plans.publishing.release import release_cycle
from boardwright.plans.quality.audit import sales_quality_audit
from boardwright.plans.quality.double_counting import (
    repeated_key_inflation,
    revenue_reconciliation,
)
from boardwright.plans.registry.edits import (
    parse_edit_ids,
    registry_metadata_history,
    update_content,
    update_metadata,
)
from boardwright.plans.registry.titles import (
    duplicate_titles,
    lookup_by_title,
    registry_drift,
)
from boardwright.plans.repository.changes import preview_changes
from boardwright.plans.repository.checkout import read_manifests, read_text_files
from boardwright.plans.repository.scaffold import scaffold_manifests
from boardwright.plans.repository.source_checks import check_sources
from boardwright.plans.repository.validation import (
    declaration_mismatches,
    normalize_resources,
    strip_declaration,
    validate_manifests,
)
from boardwright.plans.trends.anomalies import daily_revenue_anomalies
from boardwright.plans.trends.arrivals import kpi_history, revenue_restatements
from boardwright.plans.trends.monthly import (
    category_revenue_growth,
    country_month_series,
    monthly_kpis,
    product_monthly_revenue,
)
from boardwright.streaming.bursts import stream_push_bursts
from boardwright.streaming.delays import stream_order_delays
from boardwright.streaming.deployments import stream_deployments
from boardwright.streaming.orders import stream_daily_orders
from boardwright.streaming.previews import stream_preview_lifecycle
from boardwright.streaming.registry import stream_registry_edits
from boardwright.streaming.revenue import (
    stream_category_revenue,
    stream_monthly_revenue,
    stream_sales_kpis,
)
from boardwright.streaming.unmatched import stream_unmatched_lines

__all__ = [
    "sales_kpis",
    "monthly_revenue",
    "category_revenue",
    "sales_dashboard",
    "country_kpi_tiles",
    "order_totals",
    "monthly_kpis",
    "country_month_series",
    "product_monthly_revenue",
    "category_revenue_growth",
    "kpi_history",
    "revenue_restatements",
    "daily_revenue_anomalies",
    "revenue_cube",
    "product_revenue_ranking",
    "top_products_by_country",
    "order_value_percentiles",
    "discount_impact",
    "discount_response",
    "product_pairs",
    "sales_quality_audit",
    "revenue_reconciliation",
    "repeated_key_inflation",
    "cast_line_keys",
    "join_staged_lines",
    "load_staged_lines",
    "merge_order_corrections",
    "build_sales_fact",
    "refresh_revenue_summary",
    "approx_country_kpis",
    "approx_trailing_products",
    "approx_order_value_quantiles",
    "approx_frequent_products",
    "sampled_dashboard_preview",
    "forecast_category_revenue",
    "predict_product_category",
    "product_season_segments",
    "read_text_files",
    "read_manifests",
    "validate_manifests",
    "normalize_resources",
    "strip_declaration",
    "declaration_mismatches",
    "check_sources",
    "scaffold_manifests",
    "preview_changes",
    "publish_reports",
    "publish_changed_reports",
    "publish_previews",
    "delete_previews",
    "deploy_registered_folders",
    "fill_manifest_ids",
    "release_cycle",
    "export_reports",
    "parse_edit_ids",
    "update_content",
    "update_metadata",
    "registry_metadata_history",
    "lookup_by_title",
    "duplicate_titles",
    "registry_drift",
    "share_usage",
    "repoint_share",
    "resolve_table_references",
    "report_share_groups",
    "report_column_lineage",
    "studio_column_lineage",
    "share_column_usage",
    "run_report_queries",
    "run_studio_queries",
    "preview_result_changes",
    "preview_comments",
    "preview_comment_pages",
    "stale_previews",
    "merge_dry_run",
    "contested_folders",
    "branch_collisions",
    "stacked_branch_roots",
    "monthly_deploy_activity",
    "stream_sales_kpis",
    "stream_monthly_revenue",
    "stream_category_revenue",
    "stream_daily_orders",
    "stream_order_delays",
    "stream_unmatched_lines",
    "stream_registry_edits",
    "stream_preview_lifecycle",
    "stream_push_bursts",
    "stream_deployments",
]

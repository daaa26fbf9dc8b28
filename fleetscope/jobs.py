"""Registry of jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetscope.plans.catalog import addons, requests
from fleetscope.plans.cloud import baseline, inventory, networks, subnets
from fleetscope.plans.incidents import causes, context, risk, timeline
from fleetscope.plans.logs import activity, feeds, patterns
from fleetscope.plans.logs import requests as web_requests
from fleetscope.plans.logs import store as log_store
from fleetscope.plans.metrics import capacity, rollups, targets
from fleetscope.plans.state import store as state_store
from fleetscope.plans.status import (
    commands,
    current,
    health,
    history,
    placement,
    usage,
    waits,
)
from fleetscope.plans.topology import bundles, conformance, overlays, reach, rollout
from fleetscope.plans.workstation import client_configs, release_values
from fleetscope.streaming import logs as log_streams
from fleetscope.streaming import metrics as metric_streams
from fleetscope.streaming import status as status_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        addons.artifact_store_setup,
        addons.cluster_summary_report,
        addons.cluster_verify,
        addons.log_collector_wiring,
        addons.scrape_config_render,
        addons.service_endpoint_report,
        requests.catalog_resolve,
        requests.input_violations,
        requests.overlay_select,
        requests.render_configs,
        baseline.cloud_baseline_setup,
        baseline.cloud_verify,
        baseline.image_import_plan,
        baseline.security_rule_plan,
        inventory.dangling_refs,
        inventory.listing_rows,
        inventory.resource_ancestry,
        inventory.resource_inventory_sync,
        networks.external_network_setup,
        networks.tenant_network_setup,
        subnets.floating_pool_usage,
        subnets.subnet_overlaps,
        subnets.subnet_plan,
        causes.incident_cause_ranking,
        context.failed_action_context,
        context.incident_log_context,
        risk.deploy_failure_risk,
        timeline.deployment_timeline,
        activity.active_log_sources,
        activity.log_rollup,
        activity.log_sessions,
        feeds.feed_quality_audit,
        feeds.telemetry_gaps,
        patterns.frequent_log_patterns,
        patterns.log_template_mining,
        web_requests.request_log_report,
        log_store.log_search,
        log_store.log_secret_redaction,
        log_store.log_store_load,
        log_store.parsed_log_lines,
        capacity.disk_full_forecast,
        capacity.metric_anomalies,
        capacity.node_usage_clusters,
        rollups.counter_increase,
        rollups.metric_dashboard_grid,
        rollups.metric_percentiles,
        rollups.metric_rollup,
        targets.scrape_health,
        targets.scrape_target_relabel,
        state_store.kv_as_of,
        state_store.state_store_upsert,
        state_store.step_funnel,
        state_store.step_results,
        commands.first_nameserver,
        commands.package_install_outcome,
        commands.retry_budget,
        commands.unit_leaders,
        current.app_address,
        current.application_units,
        current.package_revision_lag,
        current.status_machines,
        current.status_units,
        current.unit_lookup,
        health.health_report,
        health.model_readiness,
        health.smoke_test_verdict,
        history.app_availability,
        history.error_recovery_stats,
        history.status_change_feed,
        history.unit_status_runs,
        placement.fleet_capacity_cube,
        placement.idle_machines,
        placement.model_zones,
        placement.zone_exposure,
        usage.machine_usage_ledger,
        waits.machine_start_wait,
        waits.ready_time_percentiles,
        waits.time_to_ready,
        bundles.bundle_lint,
        bundles.bundle_tables,
        bundles.similar_bundles,
        conformance.collector_coverage,
        conformance.constraint_shortfall,
        conformance.topology_drift,
        overlays.deployment_plan,
        overlays.overlay_apply,
        overlays.overlay_conflicts,
        reach.error_blast_radius,
        reach.topology_components,
        rollout.effective_app_options,
        rollout.unit_placement_plan,
        client_configs.client_config_merge,
        client_configs.client_config_lint,
        client_configs.retention_purge,
        release_values.release_values_merge,
        release_values.release_upgrade_diff,
        log_streams.stream_failure_logs,
        log_streams.stream_log_bursts,
        log_streams.stream_log_fanin,
        log_streams.stream_error_rates,
        metric_streams.stream_metric_alerts,
        metric_streams.stream_metric_windows,
        status_streams.stream_once_per_session,
        status_streams.stream_readiness,
        status_streams.stream_unit_table,
    )
}

"""Registry of all jobs in the library, grouped by topic.

A job is a function ``job(spark, source, ...)`` that returns a DataFrame. Jobs that write tables
take a ``target`` directory as their third argument.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from recadero.analytics import (
    client_months,
    clients,
    couriers,
    delays,
    demand,
    duplicates,
    incidents,
    places,
    process,
    rollup,
)
from recadero.history.clients import fact_client_as_of, scd2_client_history
from recadero.history.couriers import scd2_courier_history
from recadero.history.sites import scd2_site_history
from recadero.history.upsert import dim_client_upsert
from recadero.models import attribution, churn, dispatch, forecast, segments
from recadero.plans import (
    audit,
    catalog,
    export,
    extension,
    extract,
    housekeeping,
    incremental,
    periods,
    placeholders,
    refresh,
    reporting,
    summaries,
    tables,
    validated,
)
from recadero.quality.changes import compare_warehouses
from recadero.quality.sources import source_orphans, source_reconciliation
from recadero.quality.warehouse import constraint_report, referential_integrity
from recadero.streaming import alerts, dedup, fact, hourly, recovery, shifts, status

Job = Callable[..., DataFrame]

TOPICS: dict[str, tuple[Job, ...]] = {
    "Building the warehouse": (
        extract.source_extract,
        refresh.warehouse_refresh,
        refresh.resume_refresh,
        tables.dim_date,
        tables.dim_time,
        tables.dim_client,
        tables.dim_geography,
        tables.dim_site,
        tables.dim_courier,
        tables.dim_urgency,
        tables.dim_state,
        tables.dim_incident,
        tables.state_events_enriched,
        tables.fact_state_change,
        extension.calendar_extension,
    ),
    "Other ways to load": (
        audit.load_audit,
        periods.load_by_period,
        periods.reload_period,
        periods.period_partitioned_load,
        validated.fact_validated_load,
        incremental.fact_incremental_load,
        incremental.merge_recent,
        placeholders.load_with_placeholders,
        placeholders.fill_placeholders,
        placeholders.late_dimension_members,
        export.warehouse_database_load,
        summaries.accumulating_snapshot,
        summaries.approx_period_counts,
        housekeeping.superseded_folders,
    ),
    "History": (
        dim_client_upsert,
        scd2_client_history,
        scd2_site_history,
        scd2_courier_history,
        fact_client_as_of,
    ),
    "Data quality": (
        source_orphans,
        source_reconciliation,
        constraint_report,
        referential_integrity,
        compare_warehouses,
    ),
    "Reporting": (
        reporting.answer_questions,
        reporting.query_warehouse,
        reporting.business_report,
        reporting.warehouse_sql,
        catalog.publish_catalog,
        catalog.warehouse_catalog,
    ),
    "Demand": (
        demand.services_by_month,
        demand.requests_by_weekday,
        demand.requests_by_hour,
        demand.requests_by_day_part,
        demand.daily_demand_trend,
        rollup.demand_rollup,
    ),
    "Clients": (
        client_months.client_month_grid,
        client_months.client_month_pivot,
        client_months.client_month_matrix,
        client_months.client_month_density,
        clients.top_sites,
        clients.top_sites_per_client,
        clients.client_coverage,
        clients.segment_usage,
        clients.client_retention_cohorts,
        incidents.client_friction,
        duplicates.client_duplicate_groups,
    ),
    "Couriers": (
        couriers.top_couriers,
        couriers.courier_busy_hours,
        couriers.courier_scorecard,
        couriers.courier_peak_load,
        couriers.courier_vehicle_usage,
    ),
    "Places": (
        places.top_routes,
        places.route_delivery_times,
        places.city_activity,
        places.city_hub_rank,
        duplicates.approx_frequent_destinations,
    ),
    "Delays": (
        delays.avg_delivery_hours,
        delays.service_delivery_times,
        delays.stalled_services,
        delays.phase_delays,
        delays.slowest_phases,
        delays.approx_phase_percentiles,
        delays.city_bottlenecks,
        delays.promised_time_compliance,
    ),
    "Process": (
        process.state_transitions,
        process.process_variants,
        process.process_conformance,
        process.state_funnel,
        process.daily_backlog,
        process.state_completion_outlook,
        process.event_log_transition_times,
    ),
    "Incidents": (
        incidents.incident_frequency,
        incidents.incident_share,
        incidents.incident_state_as_of,
        incidents.incident_delay_impact,
    ),
    "Streams": (
        fact.stream_fact_load,
        dedup.stream_event_dedup,
        hourly.stream_hourly_requests,
        status.stream_service_status,
        alerts.stream_unassigned_alerts,
        recovery.stream_incident_recovery,
        shifts.stream_courier_shifts,
    ),
    "Models": (
        dispatch.delivery_time_model,
        dispatch.incident_risk_model,
        dispatch.score_services,
        forecast.demand_forecast,
        segments.client_usage_clusters,
        churn.client_churn_model,
        churn.score_clients,
        attribution.pickup_delay_attribution,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in TOPICS.values() for job in jobs}

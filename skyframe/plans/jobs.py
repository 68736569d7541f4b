"""Named jobs: each reads the flight tables in a data folder and returns its result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds ``flight_list.parquet``,
``flight_extract.parquet`` and ``flight_feed.parquet``.  Jobs that write (stores,
copies, streams) put their output in a fresh folder under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyframe.operators import activity, airports, calendar, fleet, flight_times, graph, models, quality, repairs, sequences, sketches, traffic
from skyframe.plans import daily_summary, dashboard, lookups, stores
from skyframe.plans.batch_report import run_batch_job
from skyframe.plans.quality_report import quality_report
from skyframe.plans.workflow import table_to_dashboard
from skyframe.session import fresh_dir
from skyframe.streaming import feed
from skyframe.sources.tables import copy_dataset, read_folder, read_table, table_path


def flight_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "flight_list"))


def flight_extract(spark: SparkSession, data_dir: str, columns=dashboard.DASHBOARD_COLUMNS) -> DataFrame:
    """The dashboard files with the id column named ``flight_id``, pruned to ``columns``."""
    return read_folder(spark, table_path(data_dir, "flight_extract"), columns=columns)


# Batch job and reports -------------------------------------------------------------


def batch_flight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report, _seconds = run_batch_job(spark, table_path(data_dir, "flight_list"), fresh_dir(spark, "batch-filled"))
    return report


def quality_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    profile, preview = quality_report(flight_list(spark, data_dir))
    preview.show()
    return profile


def fill_and_save_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.fill_and_save(spark, flight_list(spark, data_dir), fresh_dir(spark, "filled"))


def ingest_copy_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return copy_dataset(spark, table_path(data_dir, "flight_list"), fresh_dir(spark, "copy"), 25_000)


def partitioned_flight_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.partitioned_store(spark, flight_list(spark, data_dir), fresh_dir(spark, "by-month"))


def flight_lookup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.lookups(spark, flight_list(spark, data_dir), fresh_dir(spark, "lookups"))


def daily_summary_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_summary.store_and_report(spark, flight_list(spark, data_dir), fresh_dir(spark, "daily"))


def dedup_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.dedup_and_save(spark, flight_list(spark, data_dir), fresh_dir(spark, "dedup"))


# Dashboard -------------------------------------------------------------------------


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_stats(flight_extract(spark, data_dir))


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_options(dashboard_stats(spark, data_dir))


def dashboard_filtered_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.apply_selections(
        dashboard_stats(spark, data_dir), months=["1", "7"], types=["UNKNOWN"], departures=["EDDF", "UNKNOWN"]
    )


def dashboard_unknown_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    unknown = dashboard.unknown_flights(flight_extract(spark, data_dir))
    unknown.show(20)
    return unknown


def unified_flight_view(spark: SparkSession, data_dir: str) -> DataFrame:
    extract = read_folder(spark, table_path(data_dir, "flight_extract"), id_column=None)
    return dashboard.unified_flight_view(flight_list(spark, data_dir), extract)


def extract_date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.date_parse_audit(flight_extract(spark, data_dir, columns=["dof"]))


def extract_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    extract = read_folder(spark, table_path(data_dir, "flight_extract"), id_column=None)
    return quality.sentinel_profile(extract)


def incremental_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    extract = flight_extract(spark, data_dir, columns=[*dashboard.DASHBOARD_COLUMNS, "src_file"])
    return dashboard.incremental_dashboard(spark, extract, fresh_dir(spark, "dashboard-state"))


def table_to_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    panels, unknown = table_to_dashboard(spark, flight_list(spark, data_dir), fresh_dir(spark, "workflow"))
    unknown.show(20)
    return panels


# Repairs ---------------------------------------------------------------------------


def clean_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_dir(spark, "cleaned")
    return repairs.clean_and_save(spark, flight_list(spark, data_dir), f"{run}/flights", f"{run}/quarantine")


def recover_aircraft_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.recover_aircraft_details(flight_list(spark, data_dir))


def join_flight_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.join_fragments(flight_list(spark, data_dir))


def repair_extract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.repair_dates(read_folder(spark, table_path(data_dir, "flight_extract"), id_column=None))


def extract_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.date_orders(read_folder(spark, table_path(data_dir, "flight_extract"), columns=["src_file", "dof"]))


# Quality ---------------------------------------------------------------------------


def unknown_id_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_rate(flight_list(spark, data_dir), "flight_id")


def missing_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_rate(flight_list(spark, data_dir), "registration")


def integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.integrity_check(flight_list(spark, data_dir))


def code_format_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.code_format_anomalies(flight_list(spark, data_dir))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_cardinality(flight_list(spark, data_dir))


# Calendar --------------------------------------------------------------------------


def flights_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.flights_per_day(flight_list(spark, data_dir))


def flights_per_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.flights_per_year_month(flight_list(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.hourly_profile(flight_list(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.weekday_profile(flight_list(spark, data_dir))


def moving_average_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.moving_average_daily(flight_list(spark, data_dir))


def year_over_year_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.year_over_year_monthly(flight_list(spark, data_dir))


def seasonal_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.seasonal_pattern(flight_list(spark, data_dir))


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.peak_periods(flight_list(spark, data_dir))


def new_aircraft_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.new_aircraft_per_month(flight_list(spark, data_dir))


# Airports and routes ---------------------------------------------------------------


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports.top_routes(flight_list(spark, data_dir))


def airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports.airport_movements(flight_list(spark, data_dir))


def route_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports.route_monthly_counts(flight_list(spark, data_dir))


def top5_departures_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports.top_departures_per_month(flight_list(spark, data_dir), 5)


def airport_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports.airport_rank_by_month(flight_list(spark, data_dir))


def airport_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports.airport_month_rollup(flight_list(spark, data_dir))


def busiest_day_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports.busiest_day_per_airport(flight_list(spark, data_dir))


def route_pivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports.route_pivot_months(flight_list(spark, data_dir))


def fleet_mix_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports.fleet_mix_per_airport(flight_list(spark, data_dir))


# Fleet -----------------------------------------------------------------------------


def typecode_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.typecode_distribution(flight_list(spark, data_dir))


def registration_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.registration_patterns(flight_list(spark, data_dir))


def model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.model_usage(flight_list(spark, data_dir))


def aircraft_utilization_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.aircraft_utilization_daily(flight_list(spark, data_dir))


def aircraft_activity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.activity_periods(flight_list(spark, data_dir))


def registration_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.registration_changes(flight_list(spark, data_dir))


def typecode_model_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.typecode_model_consistency(flight_list(spark, data_dir))


def operator_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.operator_prefix_counts(flight_list(spark, data_dir))


# Flight times and sequences --------------------------------------------------------


def route_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_times.route_duration_stats(flight_list(spark, data_dir))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_times.duration_outliers(flight_list(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_times.approx_duration_quantiles(flight_list(spark, data_dir))


def aircraft_rotation_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.rotation_continuity(flight_list(spark, data_dir))


def turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.turnaround_times(flight_list(spark, data_dir))


def overlapping_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.overlapping_flights(flight_list(spark, data_dir))


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_times.route_hour_profile(flight_list(spark, data_dir))


def aircraft_daily_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.daily_rotations(flight_list(spark, data_dir))


def airborne_peak_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airborne_peaks(flight_list(spark, data_dir))


# Sketches and samples --------------------------------------------------------------


def approx_distinct_aircraft_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_per_month(flight_list(spark, data_dir))


def approx_route_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.route_heavy_hitters(flight_list(spark, data_dir), phi=0.25)


def sample_flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.sample_by_month(flight_list(spark, data_dir), fraction=0.01, seed=42)


# Route network ---------------------------------------------------------------------


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pagerank(flight_list(spark, data_dir))


def airport_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.connected_components(flight_list(spark, data_dir))


def hub_reachability_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.hub_reachability(flight_list(spark, data_dir), hub="EDDF")


def hub_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hub_connections(flight_list(spark, data_dir))


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.earliest_arrivals(flight_list(spark, data_dir))


# Flight message feed ---------------------------------------------------------------


def _feed_path(data_dir: str) -> str:
    return table_path(data_dir, "flight_feed")


def feed_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_dir(spark, "feed-checked")
    checked = feed.quarantine(spark, read_table(spark, _feed_path(data_dir)), f"{run}/valid", f"{run}/quarantine")
    return checked.select("msg_id", "received_at", "op", "icao24", "first_seen", "reason")


def feed_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.correction_audit(read_table(spark, _feed_path(data_dir)))


def flight_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.version_history(read_table(spark, _feed_path(data_dir)))


def feed_snapshot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.monthly_snapshots(spark, _feed_path(data_dir), fresh_dir(spark, "feed-months"))


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_dir(spark, "feed-dedup")
    return feed.dedup_messages_stream(spark, _feed_path(data_dir), f"{run}/out", f"{run}/checkpoint")


def stream_unknown_id_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_dir(spark, "feed-alerts")
    return feed.unknown_id_alerts_stream(spark, _feed_path(data_dir), f"{run}/out", f"{run}/checkpoint")


def stream_late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_dir(spark, "feed-late")
    return feed.late_message_report_stream(spark, _feed_path(data_dir), f"{run}/state", f"{run}/checkpoint")


def _flight_state(spark: SparkSession, data_dir: str) -> feed.FlightState:
    run = fresh_dir(spark, "feed-state")
    state = feed.FlightState(spark, f"{run}/state")
    state.run(_feed_path(data_dir), f"{run}/checkpoint")
    return state


def feed_upsert_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flight_state(spark, data_dir).current_flights()


def stream_departures_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.departures_per_day(_flight_state(spark, data_dir).changes())


def stream_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.dashboard_counts(_flight_state(spark, data_dir).changes())


def stream_hub_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.hub_hourly_windows(_flight_state(spark, data_dir).changes(), airport="EDDF")


# Learned estimates -----------------------------------------------------------------


def flight_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.flight_duration_model(flight_list(spark, data_dir))


def weekly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.weekly_traffic_forecast(flight_list(spark, data_dir))


def missing_destination_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.predict_missing_destination(flight_list(spark, data_dir))


def flight_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.flight_anomaly_scores(flight_list(spark, data_dir))

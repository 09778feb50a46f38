"""Each series, report, key and answer-decoding job against its brute-force SQL statement, run by DuckDB over
the same tables (the small size and the copy with odd rows)."""

import os

import duckdb
import pytest

from helpers import norm, same
from lakemetrics.plans import collection_jobs as C
from lakemetrics.plans import record_jobs as RJ
from lakemetrics.plans import series_jobs as SJ

PAIRS = {
    "clean_samples": (SJ.clean_samples, SJ.CLEAN_SAMPLES_SQL),
    "counter_resets": (SJ.counter_resets, SJ.COUNTER_RESETS_SQL),
    "late_hours_to_recollect": (SJ.late_hours_to_recollect, SJ.LATE_HOURS_TO_RECOLLECT_SQL),
    "unconfigured_series": (SJ.unconfigured_series, SJ.UNCONFIGURED_SERIES_SQL),
    "resolve_api_proxy": (SJ.resolve_api_proxy, SJ.RESOLVE_API_PROXY_SQL),
    "utc_date": (SJ.utc_date, SJ.UTC_DATE_SQL),
    "label_entries": (SJ.label_entries, SJ.LABEL_ENTRIES_SQL),
    "counter_increase": (SJ.counter_increase, SJ.COUNTER_INCREASE_SQL),
    "latest_value": (SJ.latest_value, SJ.LATEST_VALUE_SQL),
    "select_series": (SJ.select_series, SJ.SELECT_SERIES_SQL),
    "sum_by": (SJ.sum_by, SJ.SUM_BY_SQL),
    "avg_by": (SJ.avg_by, SJ.AVG_BY_SQL),
    "hourly_request_count": (SJ.hourly_request_count, SJ.HOURLY_REQUEST_COUNT_SQL),
    "daily_request_count": (SJ.daily_request_count, SJ.DAILY_REQUEST_COUNT_SQL),
    "mean_response_time": (SJ.mean_response_time, SJ.MEAN_RESPONSE_TIME_SQL),
    "daily_error_count": (SJ.daily_error_count, SJ.DAILY_ERROR_COUNT_SQL),
    "end_of_day_total": (SJ.end_of_day_total, SJ.END_OF_DAY_TOTAL_SQL),
    "total_requests": (RJ.total_requests, RJ.TOTAL_REQUESTS_SQL),
    "avg_response_time": (RJ.avg_response_time, RJ.AVG_RESPONSE_TIME_SQL),
    "error_counts": (RJ.error_counts, RJ.ERROR_COUNTS_SQL),
    "daily_totals": (RJ.daily_totals, RJ.DAILY_TOTALS_SQL),
    "daily_requests": (RJ.daily_requests, RJ.DAILY_REQUESTS_SQL),
    "daily_peak": (RJ.daily_peak, RJ.DAILY_PEAK_SQL),
    "available_dates": (RJ.available_dates, RJ.AVAILABLE_DATES_SQL),
    "date_bounds": (RJ.date_bounds, RJ.DATE_BOUNDS_SQL),
    "time_series": (RJ.time_series, RJ.TIME_SERIES_SQL),
    "filter_records": (RJ.filter_records, RJ.FILTER_RECORDS_SQL),
    "filter_day": (RJ.filter_day, RJ.FILTER_DAY_SQL),
    "filter_last_days": (RJ.filter_last_days, RJ.FILTER_LAST_DAYS_SQL),
    "filter_date_range": (RJ.filter_date_range, RJ.FILTER_DATE_RANGE_SQL),
    "project_records": (RJ.project_records, RJ.PROJECT_RECORDS_SQL),
    "epoch_convert": (RJ.epoch_convert, RJ.EPOCH_CONVERT_SQL),
    "label_value": (RJ.label_value, RJ.LABEL_VALUE_SQL),
    "available_proxies": (RJ.available_proxies, RJ.AVAILABLE_PROXIES_SQL),
    "default_proxies": (RJ.default_proxies, RJ.DEFAULT_PROXIES_SQL),
    "selection_overview": (RJ.selection_overview, RJ.SELECTION_OVERVIEW_SQL),
    "path_keys": (RJ.path_keys, RJ.PATH_KEYS_SQL),
    "partition_keys": (C.partition_keys, C.PARTITION_KEYS_SQL),
    "slice_label": (C.slice_label, C.SLICE_LABEL_SQL),
    "classify_responses": (C.classify_responses, C.CLASSIFY_RESPONSES_SQL),
    "decode_vector": (C.decode_vector, C.DECODE_VECTOR_SQL),
    "decode_matrix": (C.decode_matrix, C.DECODE_MATRIX_SQL),
    "drop_failed_units": (C.drop_failed_units, C.DROP_FAILED_UNITS_SQL),
    "collection_report": (C.collection_report, C.COLLECTION_REPORT_SQL),
    "render_queries": (C.render_queries, C.RENDER_QUERIES_SQL),
    "to_records": (C.to_records_job, C.TO_RECORDS_SQL),
    "parse_backfill_ranges": (C.parse_backfill_ranges, C.PARSE_BACKFILL_RANGES_SQL),
    "time_slices": (C.time_slices, C.TIME_SLICES_SQL),
    "step_grid": (C.step_grid, C.STEP_GRID_SQL),
    "date_spine": (C.date_spine, C.DATE_SPINE_SQL),
    "missing_units": (C.missing_units, C.MISSING_UNITS_SQL),
    "expand_requests": (C.expand_requests, C.EXPAND_REQUESTS_SQL),
    "merge_slices": (RJ.merge_slices, RJ.MERGE_SLICES_SQL),
    "lake_hour_gaps": (RJ.lake_hour_gaps, RJ.LAKE_HOUR_GAPS_SQL),
    "page_count": (RJ.page_count, RJ.PAGE_COUNT_SQL),
    "gate_reports": (RJ.gate_reports, RJ.GATE_REPORTS_SQL),
    "dashboard_refresh": (RJ.dashboard_refresh, RJ.DASHBOARD_REFRESH_SQL),
    "lake_audit": (RJ.lake_audit, RJ.LAKE_AUDIT_SQL),
    "combine_frames": (RJ.combine_frames, RJ.COMBINE_FRAMES_SQL),
    "lake_report": (RJ.lake_report, RJ.LAKE_REPORT_SQL),
    "export_csv": (RJ.export_csv, RJ.EXPORT_CSV_SQL),
    "order_by_time": (RJ.order_by_time, RJ.ORDER_BY_TIME_SQL),
    "series_summaries": (SJ.series_summaries_to_lake, SJ.SERIES_SUMMARIES_SQL),
    "scrape_outages": (SJ.scrape_outages, SJ.SCRAPE_OUTAGES_SQL),
    "lake_reconciliation": (SJ.lake_reconciliation, SJ.LAKE_RECONCILIATION_SQL),
    "error_share": (SJ.error_share, SJ.ERROR_SHARE_SQL),
    "traffic_spikes": (SJ.traffic_spikes, SJ.TRAFFIC_SPIKES_SQL),
    "service_level_report": (RJ.service_level_report, RJ.SERVICE_LEVEL_REPORT_SQL),
    "recollection_changes": (C.recollection_changes, C.RECOLLECTION_CHANGES_SQL),
    "repair_requests": (C.repair_requests, C.REPAIR_REQUESTS_SQL),
    "lake_migration": (RJ.lake_migration, RJ.LAKE_MIGRATION_SQL),
    "validate_definitions": (C.validate_definitions, C.VALIDATE_DEFINITIONS_SQL),
}


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_reference_sql(spark, folder, name):
    job, sql = PAIRS[name]
    df = job(spark, folder)
    cols = df.columns
    got = sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    rel = duck(folder).execute(sql)
    names = [d[0] for d in rel.description]
    want = sorted((tuple(norm(r[names.index(c)]) for c in cols) for r in rel.fetchall()), key=repr)
    assert same(tuple(got), tuple(want))

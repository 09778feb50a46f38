"""Jobs over saved metric-server answers and requested backfill ranges:
classification, decoding, unit bookkeeping, range planning, and turning
answers into lake records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions import times as T
from lakemetrics.operators import backfill as B
from lakemetrics.operators import quality as Q
from lakemetrics.operators import responses as R
from lakemetrics.operators.records import to_records
from lakemetrics.schema import LAKE_COLUMNS
from lakemetrics.sources import lake
from lakemetrics.sources.tables import Tables


def _responses(spark, root) -> DataFrame:
    return Tables(spark, root).query_responses


def classify_responses(spark: SparkSession, root: str) -> DataFrame:
    c = R.classify_responses(_responses(spark, root))
    return c.select("request_id", "status", "n_series", "n_points", "n_warnings", "error_text")


def decode_vector(spark: SparkSession, root: str) -> DataFrame:
    return R.decode_vector(_responses(spark, root))


def decode_matrix(spark: SparkSession, root: str) -> DataFrame:
    return R.decode_matrix(_responses(spark, root))


def drop_failed_units(spark: SparkSession, root: str) -> DataFrame:
    c = R.classify_responses(_responses(spark, root))
    return R.drop_failed_units(c).select("request_id", "run_id", "app", "metric_name", "slice_start")


def collection_report(spark: SparkSession, root: str) -> DataFrame:
    return R.collection_report(R.classify_responses(_responses(spark, root)))


def to_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored record of every point of every successful answer."""
    c = R.classify_responses(_responses(spark, root))
    ok = c.where(R.strict_success(c, ("vector", "matrix")))
    pts = R.decode_points(ok, ["request_id", "app", "metric_name"])
    return to_records(pts).select("request_id", *LAKE_COLUMNS)


def slice_label(spark: SparkSession, root: str) -> DataFrame:
    s = _responses(spark, root).where(F.col("kind") == "range").select("slice_start", "slice_end").distinct()
    return s.select("slice_start", "slice_end", T.slice_label("slice_start", "slice_end").alias("label"))


def partition_keys(spark: SparkSession, root: str) -> DataFrame:
    s = _responses(spark, root).select("slice_start").distinct()
    return s.select("slice_start", *T.partition_keys("slice_start"))


# ------------------------------------------------------------------ ranges


def _valid(spark, root) -> DataFrame:
    return B.valid_ranges(B.parse_backfill_ranges(Tables(spark, root).backfill_ranges))


def parse_backfill_ranges(spark: SparkSession, root: str) -> DataFrame:
    p = B.parse_backfill_ranges(Tables(spark, root).backfill_ranges)
    return p.select("range_id", "app", "start_ts", "end_ts", "step_ms", "valid", "reason")


def time_slices(spark: SparkSession, root: str) -> DataFrame:
    return B.time_slices(_valid(spark, root)).select(
        "range_id", "slice_no", "slice_start", "slice_end", "slice_label"
    )


def step_grid(spark: SparkSession, root: str) -> DataFrame:
    return B.step_grid(_valid(spark, root)).select("range_id", "timestamp", "slice_no")


def expand_requests(spark: SparkSession, root: str) -> DataFrame:
    return B.expand_requests(_valid(spark, root), Tables(spark, root).metric_definitions)


def render_queries(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return B.render_queries(t.api_proxies, t.metric_definitions)


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    return B.date_spine(_valid(spark, root))


def missing_units(spark: SparkSession, root: str) -> DataFrame:
    slices = B.time_slices(_valid(spark, root))
    return B.missing_units(slices, _responses(spark, root))


def repair_requests(spark: SparkSession, root: str) -> DataFrame:
    """What to ask the server for again, or for the first time, to complete all backfills."""
    return B.repair_requests(expand_requests(spark, root), B.request_outcomes(_responses(spark, root)))


def validate_definitions(spark: SparkSession, root: str) -> DataFrame:
    checked = Q.validate_definitions(Tables(spark, root).metric_definitions)
    Q.require_usable_definitions(checked)
    return checked


# -------------------------------------------------------------- to the lake


def range_backfill_to_lake(spark: SparkSession, root: str, lake_root: str | None = None,
                           compression: str = "snappy",
                           row_group_bytes: int = lake.DEFAULT_ROW_GROUP_BYTES,
                           report_root: str | None = None) -> DataFrame:
    """Upsert the points of saved range answers into a lake (dropping failed
    units) and return the lake's content.  The units that failed are stored with their errors
    in ``report_root``, a folder outside the lake."""
    from lakemetrics.session import work_dir

    lake_root = lake_root or work_dir(spark, "range-lake")
    # Both the failed units and the points need every answer's outcome.
    classified = lake.stage(R.classify_responses(_responses(spark, root).where("kind = 'range'")).drop("body"), "classified")
    failed = R.collection_report(classified).where(F.col("status") == "failed")
    failed.write.mode("overwrite").parquet(report_root or work_dir(spark, "failed-units"))
    lake.upsert_range(R.range_records(classified).select(*LAKE_COLUMNS), lake_root, compression, row_group_bytes)
    return lake.read_lake(spark, lake_root)


def instant_snapshot_to_lake(spark: SparkSession, root: str, lake_root: str | None = None,
                             compression: str = "snappy",
                             row_group_bytes: int = lake.DEFAULT_ROW_GROUP_BYTES) -> DataFrame:
    """Write the winning snapshot of each (app, day) into a snapshot lake (a
    root of its own, apart from range data) and return the lake's content."""
    from lakemetrics.session import work_dir

    lake_root = lake_root or work_dir(spark, "snapshot-lake")
    recs = R.snapshot_records(_responses(spark, root))
    lake.write_snapshot(recs.select(*LAKE_COLUMNS), lake_root, compression, row_group_bytes)
    return lake.read_lake(spark, lake_root)


# ------------------------------------------------------------ collection


def _ask(spark, root, requests, run_id, base_url, fetch, parallelism, wait_s) -> DataFrame:
    """Answers of the server at ``base_url``; without one, of the recorded replies."""
    from lakemetrics.sources import metrics_server as MS
    from lakemetrics.sources.recorded_replies import recorded_answers

    if base_url is None:
        answers = recorded_answers(requests, Tables(spark, root).server_replies, run_id)
    else:
        answers = MS.fetch_answers(requests, base_url, run_id, fetch=fetch, parallelism=parallelism, wait_s=wait_s)
    return lake.stage(answers, "answers")


def collect_range(spark: SparkSession, root: str, base_url: str | None = None, lake_root: str | None = None,
                  run_id: int = 1, fetch=None, parallelism: int = 8, wait_s: float = 0.5) -> DataFrame:
    """The collector's range mode: ask for every valid requested range, slice and
    definition, upsert the points into the lake and return the run's report.  One
    failed answer discards its unit, which is a slice of one requested range."""
    from lakemetrics.session import work_dir
    from lakemetrics.sources import metrics_server as MS

    unit = ["run_id", "range_id", "app", "slice_start"]
    requests = MS.range_requests(B.expand_requests(_valid(spark, root), Tables(spark, root).metric_definitions))
    answers = _ask(spark, root, requests, run_id, base_url, fetch, parallelism, wait_s)
    lake.upsert_range(R.collected_records(answers, unit).select(*LAKE_COLUMNS), lake_root or work_dir(spark, "range-lake"))
    return R.collection_report(R.classify_responses(answers), unit)


def latest_recorded_instant(spark: SparkSession, root: str) -> int:
    """Epoch ms of the last instant that the recorded server was asked about."""
    asked = Tables(spark, root).server_replies.where("end_at is null")
    return asked.agg(F.max(T.epoch_ms("start_at"))).first()[0] or 0


def collect_instant(spark: SparkSession, root: str, base_url: str | None = None, at=None,
                    lake_root: str | None = None, run_id: int = 1, fetch=None, parallelism: int = 8, wait_s: float = 0.5) -> DataFrame:
    """The collector's instant mode: ask for every configured proxy and definition at
    ``at`` (default: now, which for recorded replies is their last instant), store the
    day's snapshot of each proxy in a lake of its own and return the run's report."""
    import time

    from lakemetrics.session import work_dir
    from lakemetrics.sources import metrics_server as MS

    if at is None:
        at = latest_recorded_instant(spark, root) if base_url is None else int(time.time() * 1000)
    t = Tables(spark, root)
    requests = MS.instant_requests(t.api_proxies, t.metric_definitions, at)
    answers = _ask(spark, root, requests, run_id, base_url, fetch, parallelism, wait_s)
    return _store_snapshots(answers, lake_root or work_dir(spark, "snapshot-lake"))


def collect_instants(spark: SparkSession, root: str, instants: list[int], lake_root: str, base_url: str | None = None,
                     fetch=None, parallelism: int = 8, wait_s: float = 0.5) -> DataFrame:
    """:func:`collect_instant` for several instants in epoch ms at once.  Each is a run of its
    own, with the instant as ``run_id``; a day keeps its last successful run."""
    from lakemetrics.sources import metrics_server as MS

    t = Tables(spark, root)
    requests = MS.instant_requests(t.api_proxies, t.metric_definitions, *instants)
    answers = _ask(spark, root, requests, 0, base_url, fetch, parallelism, wait_s)
    return _store_snapshots(answers.withColumn("run_id", T.epoch_ms("slice_start")), lake_root)


def _store_snapshots(answers: DataFrame, lake_root: str) -> DataFrame:
    """Store the snapshots that the answers give and return the report of their runs."""
    records = R.dedupe_points(R.snapshot_records(answers))
    lake.write_snapshot(records.select(*LAKE_COLUMNS), lake_root)
    return R.collection_report(R.classify_responses(answers))


def recollection_changes(spark: SparkSession, root: str) -> DataFrame:
    """What collecting a slice again changed."""
    return R.recollection_changes(_responses(spark, root))


# Reference statements for DuckDB over the tables registered under their names.

_UTC = "make_timestamp(epoch_us({}))"

PARTITION_KEYS_SQL = f"""
SELECT DISTINCT slice_start,
  strftime({_UTC.format('slice_start')}, '%Y') AS year,
  strftime({_UTC.format('slice_start')}, '%m') AS month,
  strftime({_UTC.format('slice_start')}, '%d') AS day
FROM query_responses"""

SLICE_LABEL_SQL = f"""
SELECT DISTINCT slice_start, slice_end,
  strftime({_UTC.format('slice_start')}, '%H%M%S') || '_' || strftime({_UTC.format('slice_end')}, '%H%M%S') AS label
FROM query_responses WHERE kind = 'range'"""

CLASSIFY_RESPONSES_SQL = """
WITH p AS (
  SELECT request_id, kind, http_status, body, error,
    body IS NOT NULL AND json_valid(body) AS valid,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_extract_string(body, '$.status') END AS st,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_extract_string(body, '$.data.resultType') END AS rt,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_extract(body, '$.data.result') END AS res,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_extract(body, '$.warnings') END AS warn,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_extract_string(body, '$.error') END AS err
  FROM query_responses),
c AS (
  SELECT *,
    http_status IS DISTINCT FROM 200 OR NOT valid OR st IS DISTINCT FROM 'success' AS failed,
    (kind = 'range' AND rt = 'matrix') OR (kind = 'instant' AND rt IN ('vector', 'matrix')) AS accepted,
    coalesce(json_array_length(res), 0) AS n_series_raw,
    CASE WHEN rt = 'vector' THEN coalesce(json_array_length(res), 0)
         WHEN rt = 'matrix' THEN coalesce(list_sum(list_transform(
           CAST(json_extract(res, '$[*].values') AS JSON[]), lambda v: coalesce(json_array_length(v), 0))), 0)
         ELSE 0 END AS n_points_raw
  FROM p)
SELECT request_id,
  CASE WHEN failed THEN 'error' WHEN NOT accepted THEN 'unsupported'
       WHEN n_points_raw = 0 THEN 'empty' ELSE 'ok' END AS status,
  CAST(CASE WHEN NOT failed AND accepted THEN n_series_raw ELSE 0 END AS INTEGER) AS n_series,
  CAST(CASE WHEN NOT failed AND accepted THEN n_points_raw ELSE 0 END AS INTEGER) AS n_points,
  CAST(coalesce(json_array_length(warn), 0) AS INTEGER) AS n_warnings,
  coalesce(error, CASE WHEN failed THEN err END) AS error_text
FROM c"""

_SUCCESS_BODIES_SQL = """
  SELECT request_id, app, metric_name, body FROM query_responses
  WHERE body IS NOT NULL AND json_valid(body) AND json_extract_string(body, '$.status') = 'success'
    AND json_extract_string(body, '$.data.resultType') = '{}'"""

# Point time: epoch seconds cut to whole milliseconds through a decimal.
_POINT_TS_SQL = "make_timestamp(CAST(floor(CAST(json_extract_string({p}, '$[0]') AS DECIMAL(38, 9)) * 1000) AS BIGINT) * 1000)"
_POINT_VALUE_SQL = "TRY_CAST(json_extract_string({p}, '$[1]') AS DOUBLE)"
_ENTRY_LABELS_SQL = (
    "coalesce(list_sort(map_entries(CAST(json_extract({m}, '$.metric') AS MAP(VARCHAR, VARCHAR)))), [])"
)

DECODE_VECTOR_SQL = f"""
WITH ok AS ({_SUCCESS_BODIES_SQL.format('vector')}),
e AS (SELECT request_id, app, metric_name, unnest(CAST(json_extract(body, '$.data.result') AS JSON[])) AS entry FROM ok)
SELECT request_id, app, metric_name,
  {_POINT_TS_SQL.format(p="json_extract(entry, '$.value')")} AS timestamp,
  {_POINT_VALUE_SQL.format(p="json_extract(entry, '$.value')")} AS value,
  {_ENTRY_LABELS_SQL.format(m='entry')} AS labels
FROM e"""

DECODE_MATRIX_SQL = f"""
WITH ok AS ({_SUCCESS_BODIES_SQL.format('matrix')}),
e AS (SELECT request_id, app, metric_name, unnest(CAST(json_extract(body, '$.data.result') AS JSON[])) AS entry FROM ok),
p AS (SELECT request_id, app, metric_name, entry, unnest(CAST(json_extract(entry, '$.values') AS JSON[])) AS pt FROM e)
SELECT request_id, app, metric_name,
  {_POINT_TS_SQL.format(p='pt')} AS timestamp,
  {_POINT_VALUE_SQL.format(p='pt')} AS value,
  {_ENTRY_LABELS_SQL.format(m='entry')} AS labels
FROM p"""

DROP_FAILED_UNITS_SQL = f"""
WITH c AS ({CLASSIFY_RESPONSES_SQL}),
q AS (SELECT r.request_id, r.run_id, r.app, r.metric_name, r.slice_start, c.status
      FROM query_responses r JOIN c USING (request_id)),
bad AS (SELECT DISTINCT run_id, app, slice_start FROM q WHERE status IN ('error', 'unsupported'))
SELECT request_id, run_id, app, metric_name, slice_start FROM q
WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.run_id = q.run_id AND b.app = q.app AND b.slice_start = q.slice_start)"""

COLLECTION_REPORT_SQL = f"""
WITH c AS ({CLASSIFY_RESPONSES_SQL})
SELECT r.run_id, r.app, r.slice_start,
  CASE WHEN bool_or(c.status IN ('error', 'unsupported')) THEN 'failed' ELSE 'ok' END AS status,
  count(*) AS n_requests,
  CAST(sum(CASE WHEN c.status = 'ok' THEN c.n_points ELSE 0 END) AS BIGINT) AS n_points,
  CAST(sum(CASE WHEN c.status = 'ok' THEN c.n_warnings ELSE 0 END) AS BIGINT) AS n_warnings,
  list_sort(list_distinct(list(c.error_text))) AS errors,
  max(r.elapsed_ms) AS elapsed_ms
FROM query_responses r JOIN c USING (request_id)
GROUP BY r.run_id, r.app, r.slice_start"""

RENDER_QUERIES_SQL = r"""
SELECT p.app, d.metric_name,
  replace(d.query, '%s', replace(replace(p.app, '\', '\\'), '"', '\"')) AS query
FROM api_proxies p CROSS JOIN (SELECT DISTINCT metric_name, query FROM metric_definitions) d"""

_RECORD_PARTS_SQL = """
  strftime(timestamp, '%Y-%m-%d') AS date, strftime(timestamp, '%Y') AS year,
  strftime(timestamp, '%m') AS month, strftime(timestamp, '%d') AS day"""

TO_RECORDS_SQL = f"""
WITH pts AS (
  SELECT * FROM ({DECODE_VECTOR_SQL})
  UNION ALL
  SELECT * FROM ({DECODE_MATRIX_SQL})),
ok AS (SELECT pts.* FROM pts JOIN query_responses r USING (request_id) WHERE r.http_status = 200)
SELECT request_id, timestamp, metric_name, value,
  coalesce(list_filter(labels, lambda e: e.key = 'apiproxy')[1].value,
           list_filter(labels, lambda e: e.key = 'app')[1].value, '') AS api_proxy,
  labels, {_RECORD_PARTS_SQL}, app
FROM ok"""


def _rfc3339_us_sql(c: str) -> str:
    """Epoch microseconds of exact RFC 3339 text in column ``c``, else NULL
    (wrong form, or no such day, hour, minute, second or offset)."""
    frac = f"coalesce(CAST(floor(CAST('0' || nullif(regexp_extract({c}, '(\\.\\d+)', 1), '') AS DECIMAL(38, 9)) * 1000000) AS BIGINT), 0)"
    sign = f"CASE WHEN substr(right({c}, 6), 1, 1) = '-' THEN -1 ELSE 1 END"
    offset = (f"CASE WHEN right({c}, 1) = 'Z' THEN 0 ELSE {sign} * (CAST(substr(right({c}, 5), 1, 2) AS BIGINT) * 3600 "
              f"+ CAST(right({c}, 2) AS BIGINT) * 60) * 1000000 END")
    return f"""CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})$')
    AND TRY_CAST(substr({c}, 1, 10) AS DATE) IS NOT NULL
    AND CAST(substr({c}, 12, 2) AS INTEGER) < 24 AND CAST(substr({c}, 15, 2) AS INTEGER) < 60
    AND CAST(substr({c}, 18, 2) AS INTEGER) < 60
    AND (right({c}, 1) = 'Z' OR (CAST(substr(right({c}, 5), 1, 2) AS INTEGER) <= 18 AND CAST(right({c}, 2) AS INTEGER) < 60))
  THEN epoch_us(CAST(TRY_CAST(substr({c}, 1, 10) AS DATE) AS TIMESTAMP))
    + CAST(substr({c}, 12, 2) AS BIGINT) * 3600000000 + CAST(substr({c}, 15, 2) AS BIGINT) * 60000000
    + CAST(substr({c}, 18, 2) AS BIGINT) * 1000000 + {frac} - {offset}
  END"""


_STEP_COUNT_SQL = "TRY_CAST(regexp_extract(step_text, '^(\\d+)', 1) AS BIGINT)"
_STEP_UNIT_SQL = ("CASE regexp_extract(step_text, '([smhd])$', 1) WHEN 's' THEN 1000 WHEN 'm' THEN 60000 "
                  "WHEN 'h' THEN 3600000 ELSE 86400000 END")

_PARSED_SQL = f"""
WITH p AS (
  SELECT range_id, app, start_text, end_text, step_text,
    {_rfc3339_us_sql('start_text')} AS s_us,
    {_rfc3339_us_sql('end_text')} AS e_us,
    CASE WHEN step_text IS NULL THEN 3600000
         WHEN regexp_matches(step_text, '^(\\d+)([smhd])$') AND {_STEP_COUNT_SQL} > 0
         THEN TRY_CAST(CAST({_STEP_COUNT_SQL} AS HUGEINT) * {_STEP_UNIT_SQL} AS BIGINT) END AS step_ms
  FROM backfill_ranges),
r AS (
  SELECT *, CASE WHEN s_us IS NULL THEN 'bad_start' WHEN end_text IS NULL THEN 'missing_end'
    WHEN e_us IS NULL THEN 'bad_end' WHEN step_ms IS NULL THEN 'bad_step'
    WHEN s_us >= e_us THEN 'not_increasing' END AS reason
  FROM p)
SELECT range_id, app, make_timestamp(s_us) AS start_ts, make_timestamp(e_us) AS end_ts, step_ms,
  reason IS NULL AS valid, reason, start_text, s_us, e_us
FROM r"""

_VALID_SQL = f"""
  SELECT range_id, app, start_text, step_ms,
    CAST(floor(s_us / 1000) AS BIGINT) AS s_ms, CAST(floor(e_us / 1000) AS BIGINT) AS e_ms,
    CASE WHEN right(start_text, 1) = 'Z' THEN 0 ELSE
      (CASE WHEN substr(right(start_text, 6), 1, 1) = '-' THEN -1 ELSE 1 END)
      * (CAST(substr(right(start_text, 5), 1, 2) AS BIGINT) * 3600 + CAST(right(start_text, 2) AS BIGINT) * 60) END AS off_s
  FROM ({_PARSED_SQL}) WHERE valid"""

PARSE_BACKFILL_RANGES_SQL = f"""
SELECT range_id, app, start_ts, end_ts, step_ms, valid, reason FROM ({_PARSED_SQL})"""

_HHMMSS_SQL = ("lpad(CAST((({m} // 1000 + {o}) % 86400 + 86400) % 86400 // 3600 AS VARCHAR), 2, '0') || "
               "lpad(CAST((({m} // 1000 + {o}) % 86400 + 86400) % 86400 % 3600 // 60 AS VARCHAR), 2, '0') || "
               "lpad(CAST((({m} // 1000 + {o}) % 86400 + 86400) % 86400 % 60 AS VARCHAR), 2, '0')")

_SLICES_SQL = f"""
WITH v AS ({_VALID_SQL}),
n AS (SELECT *, CAST(ceil((e_ms - s_ms) / 21600000.0) AS BIGINT) AS n_slices FROM v),
k AS (SELECT *, unnest(range(0, n_slices)) AS slice_no FROM n),
s AS (SELECT *, s_ms + slice_no * 21600000 AS a_ms, least(s_ms + slice_no * 21600000 + 21600000, e_ms) AS b_ms FROM k)
SELECT range_id, CAST(slice_no AS INTEGER) AS slice_no, make_timestamp(a_ms * 1000) AS slice_start,
  make_timestamp(b_ms * 1000) AS slice_end,
  {_HHMMSS_SQL.format(m='a_ms', o='off_s')} || '_' || {_HHMMSS_SQL.format(m='b_ms', o='off_s')} AS slice_label,
  app
FROM s"""

TIME_SLICES_SQL = f"""
SELECT range_id, slice_no, slice_start, slice_end, slice_label FROM ({_SLICES_SQL})"""

_GRID_SQL = f"""
WITH v AS ({_VALID_SQL}),
k AS (SELECT *, unnest(range(0, (e_ms - s_ms) // step_ms + 1)) AS k,
        CAST(ceil((e_ms - s_ms) / 21600000.0) AS BIGINT) AS n_slices FROM v)
SELECT range_id, make_timestamp((s_ms + k * step_ms) * 1000) AS timestamp,
  CAST(least((k * step_ms) // 21600000, n_slices - 1) AS INTEGER) AS slice_no, app, step_ms
FROM k"""

STEP_GRID_SQL = f"""
SELECT range_id, timestamp, slice_no FROM ({_GRID_SQL})"""

DATE_SPINE_SQL = f"""
WITH v AS ({_VALID_SQL})
SELECT range_id, CAST(unnest(range(CAST(to_timestamp(0) AS DATE) + CAST(floor(s_ms / 86400000) AS INTEGER),
  CAST(to_timestamp(0) AS DATE) + CAST(floor(e_ms / 86400000) AS INTEGER) + 1, INTERVAL 1 DAY)) AS DATE) AS day
FROM v"""

MISSING_UNITS_SQL = f"""
WITH sl AS ({_SLICES_SQL}),
c AS ({CLASSIFY_RESPONSES_SQL}),
u AS (
  SELECT r.range_id, r.run_id, r.app, r.slice_start, bool_or(c.status IN ('error', 'unsupported')) AS bad
  FROM query_responses r JOIN c USING (request_id) WHERE r.kind = 'range'
  GROUP BY r.range_id, r.run_id, r.app, r.slice_start),
ps AS (
  SELECT range_id, slice_start, bool_and(bad) AS all_bad, count(DISTINCT run_id) AS n_runs
  FROM u GROUP BY range_id, slice_start)
SELECT sl.range_id, sl.slice_start, sl.slice_end, sl.app,
  CASE WHEN ps.all_bad IS NULL THEN 'never_requested' WHEN ps.all_bad THEN 'failed' ELSE 'collected' END AS status,
  coalesce(ps.n_runs, 0) AS n_runs
FROM sl LEFT JOIN ps ON ps.range_id = sl.range_id AND ps.slice_start = sl.slice_start"""

EXPAND_REQUESTS_SQL = rf"""
WITH sl AS ({_SLICES_SQL}),
g AS ({_GRID_SQL}),
o AS (SELECT range_id, slice_no, min(timestamp) AS eval_start, max(timestamp) AS eval_end, any_value(step_ms) AS step_ms
      FROM g GROUP BY range_id, slice_no),
d AS (SELECT DISTINCT metric_name, query FROM metric_definitions)
SELECT sl.range_id, sl.slice_no, sl.app, d.metric_name,
  replace(d.query, '%s', replace(replace(sl.app, '\', '\\'), '"', '\"')) AS query,
  sl.slice_start, sl.slice_end, o.eval_start, o.eval_end, o.step_ms
FROM sl JOIN o USING (range_id, slice_no) CROSS JOIN d"""

VALIDATE_DEFINITIONS_SQL = """
WITH d AS (
  SELECT metric_name, query, labels, source_metric, proxy_label, window_s, agg, by_labels, count(*) AS n_copies
  FROM metric_definitions GROUP BY ALL)
SELECT metric_name, query, n_copies,
  CAST((length(query) - length(replace(query, '%s', ''))) // 2 AS INTEGER) AS n_placeholders,
  CASE WHEN source_metric IS NULL OR agg IS NULL THEN 'unsupported'
       WHEN proxy_label IS NULL THEN 'no_proxy' ELSE 'ok' END AS status,
  count(*) OVER (PARTITION BY metric_name) > 1 AS name_clash
FROM d"""

RECOLLECTION_CHANGES_SQL = f"""
WITH c AS ({CLASSIFY_RESPONSES_SQL}),
q AS (SELECT DISTINCT r.request_id, r.run_id, r.range_id, r.app, r.slice_start, r.fetched_at, c.status
      FROM query_responses r JOIN c USING (request_id) WHERE r.kind = 'range' AND r.range_id IS NOT NULL),
u AS (SELECT run_id, range_id, app, slice_start, max(fetched_at) AS last_fetched FROM q GROUP BY ALL
      HAVING NOT bool_or(status IN ('error', 'unsupported'))),
n AS (SELECT *, lag(run_id) OVER (PARTITION BY range_id, app, slice_start ORDER BY last_fetched, run_id) AS before FROM u),
p AS (SELECT q.run_id, q.range_id, q.app, q.slice_start, m.metric_name, m.labels, m.timestamp, max(m.value) AS value
      FROM q JOIN ({DECODE_MATRIX_SQL}) m ON m.request_id = q.request_id AND m.app = q.app GROUP BY ALL),
new AS (SELECT n.run_id AS run, p.* EXCLUDE (run_id) FROM n JOIN p USING (run_id, range_id, app, slice_start)
        WHERE before IS NOT NULL),
old AS (SELECT n.run_id AS run, p.* EXCLUDE (run_id) FROM n JOIN p
        ON p.run_id = n.before AND p.range_id = n.range_id AND p.app = n.app AND p.slice_start = n.slice_start)
SELECT run AS run_id, range_id, app, slice_start, metric_name, labels, timestamp,
  CASE WHEN old.value IS NULL THEN 'added' WHEN new.value IS NULL THEN 'dropped' ELSE 'changed' END AS change,
  old.value AS old_value, new.value AS new_value
FROM new FULL JOIN old USING (run, range_id, app, slice_start, metric_name, labels, timestamp)
WHERE new.value IS DISTINCT FROM old.value"""

REPAIR_REQUESTS_SQL = f"""
WITH req AS ({EXPAND_REQUESTS_SQL}),
kept AS ({DROP_FAILED_UNITS_SQL}),
c AS ({CLASSIFY_RESPONSES_SQL}),
answers AS (
  SELECT r.range_id, r.app, r.slice_start, r.metric_name,
    r.request_id IN (SELECT request_id FROM kept) AS done,
    coalesce(contains(c.error_text, 'too many samples'), false) AS refused
  FROM query_responses r JOIN c USING (request_id) WHERE r.kind = 'range'),
o AS (
  SELECT range_id, app, slice_start, metric_name, bool_or(done) AS done, bool_or(refused) AS refused
  FROM answers GROUP BY ALL),
todo AS (
  SELECT req.*, CASE WHEN o.done IS NULL THEN 'never_sent' WHEN o.refused THEN 'too_large' ELSE 'failed' END AS reason,
    unnest(range(epoch_us(eval_start), epoch_us(eval_end) + 1, req.step_ms * 1000)) AS us,
    (epoch_us(eval_end) - epoch_us(eval_start)) // (req.step_ms * 1000) + 1 AS n
  FROM req LEFT JOIN o USING (range_id, app, slice_start, metric_name)
  WHERE o.done IS NOT TRUE),
halves AS (
  SELECT *, reason = 'too_large' AND 2 * ((us - epoch_us(eval_start)) // (step_ms * 1000)) >= n AND n > 1 AS second
  FROM todo)
SELECT range_id, slice_no, app, metric_name, query, make_timestamp(min(us)) AS eval_start,
  make_timestamp(max(us)) AS eval_end, step_ms, reason
FROM halves GROUP BY range_id, slice_no, app, metric_name, query, step_ms, reason, second"""

"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

The tables are registered as views under their own names.  ``ACCESS_LOG``
restates the ingestion rules (``.log`` files, JSON objects, ISO-8601 times,
first line per request id by file name and line number) so that each query
below can be compared with the Spark job of the same name.
"""

ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?|\d{8}T\d{4}(\d{2}([.,]\d{1,9})?)?)"
    r"(Z|[+-]\d{2}(:?\d{2})?)?$"
)

ACCESS_LOG = rf"""
WITH lines AS (
    SELECT file_name, line_no, line FROM log_lines WHERE suffix(file_name, '.log')
), objects AS (
    SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj FROM lines
), fields AS (
    SELECT *,
           CASE WHEN is_obj THEN json_extract_string(line, '$.time_iso8601') END AS t_text,
           CASE WHEN is_obj THEN json_extract_string(line, '$.request_id') END AS rid
    FROM objects
), normalised AS (
    SELECT *,
           regexp_replace(t_text, '^(\d{{4}})(\d{{2}})(\d{{2}})T(\d{{2}})(\d{{2}})(\d{{2}})', '\1-\2-\3T\4:\5:\6') AS t_ext
    FROM fields
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(t_text, '{ISO_PATTERN}') THEN
               timezone('UTC', try_cast(
                   CASE WHEN regexp_matches(t_ext, '(Z|[+-]\d{{2}}(:?\d{{2}})?)$') THEN t_ext ELSE t_ext || '+00:00' END
                   AS TIMESTAMPTZ))
           END AS t
    FROM normalised
), classified AS (
    SELECT *,
           CASE WHEN NOT is_obj THEN 'not_json'
                WHEN t IS NULL THEN 'bad_time'
                WHEN rid IS NULL THEN 'no_request_id' END AS reason
    FROM timed
), access_log AS (
    SELECT rid AS request_id,
           try_cast(json_extract_string(line, '$.connection') AS BIGINT) AS connection,
           try_cast(json_extract_string(line, '$.connection_requests') AS BIGINT) AS connection_requests,
           json_extract_string(line, '$.http_referer') AS http_referer,
           json_extract_string(line, '$.http_x_forwarded_for') AS http_x_forwarded_for,
           json_extract_string(line, '$.remote_addr') AS remote_addr,
           json_extract_string(line, '$.request_method') AS request_method,
           json_extract_string(line, '$.request_uri') AS request_uri,
           try_cast(json_extract_string(line, '$.request_time') AS DOUBLE) AS request_time,
           try_cast(json_extract_string(line, '$.body_bytes_sent') AS BIGINT) AS body_bytes_sent,
           try_cast(json_extract_string(line, '$.status') AS INTEGER) AS status,
           CAST(t AS TIMESTAMP) AS time_iso8601
    FROM classified
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY rid ORDER BY file_name, line_no) = 1
)
"""

STATUS_COUNTS = ACCESS_LOG + "SELECT status, count(*) AS counts FROM access_log GROUP BY status"

STATUS_BY_DAY = ACCESS_LOG + (
    "SELECT CAST(time_iso8601 AS DATE) AS day_date, status, count(*) AS counts FROM access_log GROUP BY 1, 2"
)

REQUESTS_BY_WEEKDAY = ACCESS_LOG + (
    "SELECT CAST(isodow(time_iso8601) AS INTEGER) AS weekday, count(*) AS counts FROM access_log GROUP BY 1"
)

REQUESTS_PER_CONNECTION = ACCESS_LOG + """
SELECT n_requests, count(*) AS connections
FROM (SELECT connection, count(*) AS n_requests FROM access_log WHERE connection IS NOT NULL GROUP BY connection)
GROUP BY n_requests
"""

REQUESTS_BY_CALENDAR_DAY = ACCESS_LOG + """
SELECT CAST(date_diff('day', (SELECT min(CAST(time_iso8601 AS DATE)) FROM access_log), CAST(time_iso8601 AS DATE)) AS INTEGER) AS days,
       count(*) AS counts
FROM access_log GROUP BY 1
"""

REQUESTS_BY_ELAPSED_DAY = ACCESS_LOG + """
SELECT CAST(floor(epoch_us(time_iso8601 - (SELECT min(time_iso8601) FROM access_log)) / 86400000000) AS INTEGER) AS days,
       count(*) AS counts
FROM access_log WHERE time_iso8601 IS NOT NULL GROUP BY 1
"""

REQUESTS_IN_TIME_RANGE = ACCESS_LOG + """
SELECT * FROM access_log
WHERE time_iso8601 BETWEEN TIMESTAMP '2024-03-31 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59'
"""

EXPORT_HOURLY_COUNTS_CSV = ACCESS_LOG + """
, hourly AS (SELECT date_trunc('hour', time_iso8601) AS time, count(*) AS counts FROM access_log GROUP BY 1)
SELECT s.time, coalesce(h.counts, 0) AS counts
FROM (SELECT unnest(generate_series(min(time), max(time), INTERVAL 1 HOUR)) AS time FROM hourly) s
LEFT JOIN hourly h USING (time)
"""

CLASSIFY_REQUEST_URIS = ACCESS_LOG + r"""
SELECT DISTINCT request_uri,
       suffix(request_uri, '/') AS is_page_path,
       coalesce(nullif(regexp_extract(request_uri, '/([^/]+)/?$', 1), ''), 'home') AS page_name
FROM access_log WHERE request_uri IS NOT NULL
"""

INVALID_LOG_LINES = ACCESS_LOG.replace("), access_log AS (", "), unused AS (") + (
    "SELECT file_name, line_no, reason, line FROM classified WHERE reason IS NOT NULL"
)

_CLASSIFIED_ONLY = ACCESS_LOG.replace("), access_log AS (", "), unused AS (")

INGEST_BATCH_STATS = _CLASSIFIED_ONLY + """
SELECT file_name,
       count(*) AS lines_read,
       count(*) FILTER (WHERE reason IS NULL OR reason = 'no_request_id') AS valid_lines,
       CAST(min(t) FILTER (WHERE reason IS NULL OR reason = 'no_request_id') AS TIMESTAMP) AS min_time,
       CAST(max(t) FILTER (WHERE reason IS NULL OR reason = 'no_request_id') AS TIMESTAMP) AS max_time
FROM classified GROUP BY file_name
"""

DUPLICATE_REQUEST_IDS = _CLASSIFIED_ONLY + """
SELECT rid AS request_id,
       count(*) AS lines,
       count(DISTINCT line) AS variants,
       arg_min(file_name, (file_name, line_no)) AS first_file,
       arg_min(line_no, (file_name, line_no)) AS first_line_no
FROM classified WHERE reason IS NULL
GROUP BY rid HAVING count(*) >= 2
"""

FILE_INGEST_YIELD = _CLASSIFIED_ONLY + """
, valid AS (SELECT rid, file_name, line_no FROM classified WHERE reason IS NULL)
, firsts AS (SELECT rid, arg_min(file_name, (file_name, line_no)) AS file_name FROM valid GROUP BY rid)
SELECT f.file_name,
       coalesce(v.n, 0) AS valid_lines,
       coalesce(n.n, 0) AS new_requests,
       coalesce(v.n, 0) - coalesce(n.n, 0) AS repeated_lines
FROM (SELECT DISTINCT file_name FROM classified) f
LEFT JOIN (SELECT file_name, count(*) AS n FROM valid GROUP BY file_name) v USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS n FROM firsts GROUP BY file_name) n USING (file_name)
"""

# Page views without the geography columns: enough for queries over page, time and connection.
PAGE_VIEWS = ACCESS_LOG + r"""
, page_views AS (
    SELECT request_id, connection, time_iso8601 AS time,
           date_trunc('hour', time_iso8601) AS hour,
           coalesce(nullif(regexp_extract(request_uri, '/([^/]+)/?$', 1), ''), 'home') AS page_name
    FROM access_log
    WHERE suffix(request_uri, '/') AND status = 200
)
"""

PAGE_NAME_COUNTS = PAGE_VIEWS + "SELECT page_name, count(*) AS counts FROM page_views GROUP BY page_name"

FREQUENT_PAGES = PAGE_VIEWS + (
    "SELECT page_name, count(*) AS counts FROM page_views GROUP BY page_name HAVING count(*) > 10"
)

PAGE_POPULARITY_ALL = PAGE_VIEWS + """
SELECT page_name, count(*) AS counts, count(*) / sum(count(*)) OVER () AS frequency
FROM page_views WHERE page_name NOT IN ('test', 'users', 'images') GROUP BY page_name
"""

HOURLY_VIEW_COUNTS = PAGE_VIEWS + """
, hourly AS (SELECT hour, count(*) AS counts FROM page_views GROUP BY hour)
SELECT s.hour, coalesce(h.counts, 0) AS counts
FROM (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM hourly) s
LEFT JOIN hourly h USING (hour)
"""

SIX_HOUR_VIEW_COUNTS = PAGE_VIEWS + """
, buckets AS (SELECT date_trunc('day', time) + to_hours(CAST(hour(time) // 6 * 6 AS BIGINT)) AS bucket, count(*) AS counts
              FROM page_views GROUP BY 1)
SELECT s.bucket, coalesce(b.counts, 0) AS counts
FROM (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 6 HOUR)) AS bucket FROM buckets) s
LEFT JOIN buckets b USING (bucket)
"""

TIME_OF_DAY_COUNTS = PAGE_VIEWS + """
, slots AS (SELECT CAST(hour(time) * 60 + minute(time) - minute(time) % 10 AS INTEGER) AS slot, count(*) AS counts
            FROM page_views GROUP BY 1)
SELECT CAST(s.slot AS INTEGER) AS slot, printf('%02d:%02d', s.slot // 60, s.slot % 60) AS label, coalesce(c.counts, 0) AS counts
FROM (SELECT unnest(range(0, 1440, 10)) AS slot) s LEFT JOIN slots c USING (slot)
"""

PAGES_PER_CONNECTION = PAGE_VIEWS + """
SELECT distinct_pages, count(*) AS connections, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT connection, count(DISTINCT page_name) AS distinct_pages FROM page_views
      WHERE connection IS NOT NULL GROUP BY connection)
GROUP BY distinct_pages
"""

WEEKDAY_HOUR_VIEWS = PAGE_VIEWS + """
, cells AS (SELECT CAST(isodow(time) AS INTEGER) AS weekday, CAST(hour(time) AS INTEGER) AS hour_of_day, count(*) AS views
            FROM page_views GROUP BY 1, 2)
SELECT CAST(w.weekday AS INTEGER) AS weekday, CAST(h.hour_of_day AS INTEGER) AS hour_of_day, coalesce(c.views, 0) AS views
FROM (SELECT unnest(range(1, 8)) AS weekday) w
CROSS JOIN (SELECT unnest(range(0, 24)) AS hour_of_day) h
LEFT JOIN cells c ON c.weekday = w.weekday AND c.hour_of_day = h.hour_of_day
"""

PAGE_DATE_BOUNDS = PAGE_VIEWS + """
SELECT page_name, min(time) AS first_time, max(time) AS last_time, count(*) AS views,
       count(DISTINCT CAST(time AS DATE)) AS active_days
FROM page_views GROUP BY page_name
"""

SELECT_LOG_FILES = """
SELECT file_name,
       CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS position,
       CAST(row_number() OVER (ORDER BY modified_at, file_name) AS INTEGER) AS arrival_rank
FROM log_files WHERE suffix(file_name, '.log')
"""

ORACLES = {
    "status_counts": STATUS_COUNTS,
    "status_by_day": STATUS_BY_DAY,
    "requests_by_weekday": REQUESTS_BY_WEEKDAY,
    "requests_per_connection": REQUESTS_PER_CONNECTION,
    "requests_by_calendar_day": REQUESTS_BY_CALENDAR_DAY,
    "classify_request_uris": CLASSIFY_REQUEST_URIS,
    "requests_by_elapsed_day": REQUESTS_BY_ELAPSED_DAY,
    "requests_in_time_range": REQUESTS_IN_TIME_RANGE,
    "export_hourly_counts_csv": EXPORT_HOURLY_COUNTS_CSV,
    "invalid_log_lines": INVALID_LOG_LINES,
    "select_log_files": SELECT_LOG_FILES,
    "ingest_batch_stats": INGEST_BATCH_STATS,
    "duplicate_request_ids": DUPLICATE_REQUEST_IDS,
    "file_ingest_yield": FILE_INGEST_YIELD,
    "page_name_counts": PAGE_NAME_COUNTS,
    "frequent_pages": FREQUENT_PAGES,
    "page_popularity_all": PAGE_POPULARITY_ALL,
    "hourly_view_counts": HOURLY_VIEW_COUNTS,
    "six_hour_view_counts": SIX_HOUR_VIEW_COUNTS,
    "time_of_day_counts": TIME_OF_DAY_COUNTS,
    "pages_per_connection": PAGES_PER_CONNECTION,
    "weekday_hour_views": WEEKDAY_HOUR_VIEWS,
    "page_date_bounds": PAGE_DATE_BOUNDS,
}

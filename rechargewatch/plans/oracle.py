"""DuckDB SQL stating what the batch reports return.

Each constant is a complete query over the input tables registered as views
under their own names (``recharge_log``, ``province_lines``,
``offset_saves``).  The Spark jobs parse real JSON text with ``from_json``;
these queries restate the same rules with DuckDB's JSON functions so the two
can be compared row for row.  ``REPORT_SQL`` maps report names to them.
"""

from __future__ import annotations

# Parse, type and classify every message; one row per recharge_log row.
CLASSIFIED_CTE = r"""
msg AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM recharge_log
),
obj AS (
  SELECT m.* EXCLUDE (body),
    json_extract_string(body, '$.serviceName') AS service_name,
    json_extract_string(body, '$.requestId') AS request_id,
    json_extract_string(body, '$.bussinessRst') AS result_code,
    json_extract_string(body, '$.provinceCode') AS province_code,
    json_extract_string(body, '$.chargefee') AS charge_fee_text,
    json_extract_string(body, '$.receiveNotifyTime') AS notify_time,
    json_extract_string(body, '$.shouldfee') AS should_fee_text,
    json_extract_string(body, '$.startReqTime') AS start_req_time,
    json_extract_string(body, '$.endReqTime') AS end_req_time
  FROM (SELECT *, CASE WHEN is_object THEN value END AS body FROM msg) m WHERE is_object
),
typed AS (
  SELECT * FROM obj
  UNION ALL BY NAME
  SELECT * FROM msg WHERE NOT is_object
),
kinded AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'malformed'
         WHEN lower(service_name) = 'rechargenotifyreq' THEN 'notification'
         WHEN lower(service_name) = 'sendrechargereq' THEN 'request'
         ELSE 'other' END AS kind,
    CASE WHEN regexp_full_match(charge_fee_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(round(TRY_CAST(charge_fee_text AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS charge_fee,
    CASE WHEN regexp_full_match(should_fee_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(round(TRY_CAST(should_fee_text AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS should_fee,
    coalesce(result_code = '0000', false) AS is_success
  FROM typed
),
timed AS (
  SELECT *,
    CASE WHEN kind = 'notification' AND regexp_full_match(substr(request_id, 1, 14), '[0-9]{14}')
           THEN try_strptime(substr(request_id, 1, 14), '%Y%m%d%H%M%S')
         WHEN kind = 'request' AND regexp_full_match(substr(request_id, 1, 12), '[0-9]{12}')
           THEN try_strptime(substr(request_id, 1, 12), '%Y%m%d%H%M') END AS request_ts,
    CASE WHEN kind = 'notification' AND regexp_full_match(substr(notify_time, 1, 14), '[0-9]{14}')
           THEN try_strptime(substr(notify_time, 1, 14), '%Y%m%d%H%M%S') END AS notify_ts
  FROM kinded
),
classified AS (
  SELECT *,
    CASE WHEN kind = 'malformed' THEN 'malformed_json'
         WHEN kind IN ('notification', 'request') AND request_ts IS NULL THEN 'bad_request_id'
         WHEN kind = 'notification' AND notify_ts IS NULL THEN 'bad_notify_time'
         WHEN kind = 'notification' AND is_success AND charge_fee IS NULL THEN 'bad_amount'
         WHEN kind = 'request' AND should_fee IS NULL THEN 'bad_amount' END AS reason
  FROM timed
),
notes AS (
  SELECT request_id, substr(request_id, 1, 8) AS day, substr(request_id, 1, 10) AS hour,
         substr(request_id, 1, 12) AS minute, province_code, is_success,
         CASE WHEN is_success THEN charge_fee ELSE CAST(0 AS DECIMAL(18,2)) END AS amount,
         epoch_ms(notify_ts) - epoch_ms(request_ts) AS latency_ms,
         result_code, kafka_ts, notify_ts
  FROM classified WHERE kind = 'notification' AND reason IS NULL
),
reqs AS (
  SELECT request_id, province_code, start_req_time, end_req_time, result_code,
         CAST(is_success AS INTEGER) AS success_count, 1 - CAST(is_success AS INTEGER) AS failure_count,
         should_fee, substr(request_id, 1, 10) AS hour, substr(request_id, 1, 12) AS minute
  FROM classified WHERE kind = 'request' AND reason IS NULL
)
"""

# Province dimension: tokens of each stripped line, distinct pairs, conflicts.
DIMENSION_CTE = r"""
dim_tokens AS (
  SELECT line_no,
         string_split_regex(regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                            '[ \t\n\r\f\v]+') AS tok
  FROM province_lines
),
dim_lines AS (
  SELECT line_no,
         CASE WHEN len(tok) >= 2 THEN tok[1] END AS province_code,
         CASE WHEN len(tok) >= 2 THEN tok[2] END AS province
  FROM dim_tokens
),
dim AS (
  SELECT DISTINCT province_code, province FROM dim_lines WHERE province_code IS NOT NULL
),
enriched AS (
  SELECT n.*, coalesce(d.province, 'UNKNOWN') AS province
  FROM notes n LEFT JOIN dim d ON n.province_code = d.province_code
),
enriched_reqs AS (
  SELECT r.*, coalesce(d.province, 'UNKNOWN') AS province
  FROM reqs r LEFT JOIN dim d ON r.province_code = d.province_code
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _rate(n: str, d: str) -> str:
    tenths = f"((20 * ({n}) + ({d})) // (2 * ({d})))"
    return f"CAST({tenths} // 10 AS VARCHAR) || '.' || CAST({tenths} % 10 AS VARCHAR)"


_BASE = _with(CLASSIFIED_CTE)
_ENRICHED = _with(CLASSIFIED_CTE, DIMENSION_CTE)

PARSE_LOG_SQL = _BASE + """
SELECT kafka_partition, kafka_offset, service_name, request_id, result_code, province_code,
       charge_fee, notify_time, should_fee, start_req_time, end_req_time
FROM classified WHERE is_object
"""

REJECTED_RECORDS_SQL = _BASE + """
SELECT kafka_partition, kafka_offset, reason, value FROM classified WHERE reason IS NOT NULL
"""

REJECTED_REASON_COUNTS_SQL = _BASE + """
SELECT reason, count(*) AS record_count FROM classified WHERE reason IS NOT NULL GROUP BY reason
"""

NOTIFICATION_FACTS_SQL = _BASE + """
SELECT request_id, day, hour, minute, province_code, is_success, amount, latency_ms FROM notes
"""

REQUEST_DETAILS_SQL = _BASE + "SELECT * FROM reqs"

PROVINCE_DIMENSION_SQL = _with(DIMENSION_CTE.split("enriched AS")[0].rstrip().rstrip(",")) + """
SELECT province_code, province FROM dim
"""

PROVINCE_DIMENSION_AUDIT_SQL = _with(DIMENSION_CTE.split("dim AS")[0].rstrip().rstrip(",")) + """
SELECT line_no, province_code, province,
  CASE WHEN province_code IS NULL THEN 'skipped_short'
       WHEN EXISTS (SELECT 1 FROM dim_lines e WHERE e.province_code = l.province_code
                    AND e.province = l.province AND e.line_no < l.line_no) THEN 'repeated'
       WHEN EXISTS (SELECT 1 FROM dim_lines e WHERE e.province_code = l.province_code
                    AND e.line_no < l.line_no) THEN 'conflict'
       ELSE 'loaded' END AS status
FROM dim_lines l
"""

PROVINCE_NAME_COLLISIONS_SQL = _with(DIMENSION_CTE.split("enriched AS")[0].rstrip().rstrip(",")) + """
SELECT province, count(*) AS code_count, list_sort(list(province_code)) AS codes
FROM dim GROUP BY province HAVING count(*) >= 2
"""

PROVINCE_ENRICHMENT_SQL = _ENRICHED + "SELECT request_id, province_code, province FROM enriched"

UNKNOWN_PROVINCE_CODES_SQL = _ENRICHED + """
, n AS (SELECT province_code, count(*) AS c FROM notes
        WHERE province_code IS NULL OR province_code NOT IN (SELECT province_code FROM dim)
        GROUP BY province_code),
  r AS (SELECT province_code, count(*) AS c FROM reqs
        WHERE province_code IS NULL OR province_code NOT IN (SELECT province_code FROM dim)
        GROUP BY province_code)
SELECT coalesce(n.province_code, r.province_code) AS province_code,
       coalesce(n.c, 0) AS notification_count, coalesce(r.c, 0) AS request_count
FROM n FULL OUTER JOIN r ON n.province_code IS NOT DISTINCT FROM r.province_code
"""

DAILY_KPIS_SQL = _BASE + """
SELECT day, count(*) AS order_count, CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       count(*) FILTER (WHERE is_success) AS success_count, CAST(sum(latency_ms) AS BIGINT) AS latency_ms
FROM notes GROUP BY day
"""

MINUTE_TREND_SQL = _BASE + """
SELECT minute, count(*) FILTER (WHERE is_success) AS success_count, count(*) AS order_count
FROM notes GROUP BY minute
"""

HOURLY_PROVINCE_FAILURES_SQL = _ENRICHED + """
SELECT hour, province, count(*) FILTER (WHERE NOT is_success) AS failure_count
FROM enriched GROUP BY hour, province
"""

PROVINCE_VOLUME_SQL = _ENRICHED + """
SELECT province, count(*) FILTER (WHERE is_success) AS success_count, count(*) AS order_count
FROM enriched GROUP BY province
"""

PROVINCE_TOP10_SQL = _ENRICHED + f"""
, v AS (SELECT province, count(*) FILTER (WHERE is_success) AS success_count, count(*) AS order_count
        FROM enriched GROUP BY province)
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, province) AS INTEGER) AS rank,
       province, order_count, success_count, {_rate('success_count', 'order_count')} AS success_rate
FROM v ORDER BY order_count DESC, province LIMIT 10
"""

HOURLY_REVENUE_SQL = _BASE + """
SELECT hour, count(*) FILTER (WHERE is_success) AS success_count,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM notes GROUP BY hour
"""

REQUEST_FAILURE_RATE_SQL = _ENRICHED + f"""
, c AS (SELECT province, sum(failure_count) AS failure_count, count(*) AS n
        FROM enriched_reqs GROUP BY province)
SELECT province, CAST(failure_count AS BIGINT) AS failure_count, {_rate('failure_count', 'n')} AS failure_rate
FROM c
"""

PROVINCE_SUCCESS_RATE_SQL = _ENRICHED + f"""
, v AS (SELECT province, count(*) FILTER (WHERE is_success) AS success_count, count(*) AS order_count
        FROM enriched GROUP BY province)
SELECT province, order_count, success_count, {_rate('success_count', 'order_count')} AS success_rate FROM v
"""

DAILY_SUCCESS_RATE_SQL = _BASE + """
SELECT day, count(*) AS order_count, count(*) FILTER (WHERE is_success) AS success_count,
       CAST(count(*) FILTER (WHERE is_success) AS DOUBLE) / count(*) AS success_rate
FROM notes GROUP BY day
"""

DAILY_COUNTERS_SQL = _BASE + """
, k AS (SELECT day, count(*) AS c, sum(amount) AS a, count(*) FILTER (WHERE is_success) AS s,
               sum(latency_ms) AS t FROM notes GROUP BY day)
SELECT day AS key, 'count' AS field, CAST(c AS DECIMAL(38,2)) AS value FROM k
UNION ALL SELECT day, 'countMonry', CAST(a AS DECIMAL(38,2)) FROM k
UNION ALL SELECT day, 'successCount', CAST(s AS DECIMAL(38,2)) FROM k
UNION ALL SELECT day, 'countTime', CAST(t AS DECIMAL(38,2)) FROM k
"""

MINUTE_COUNTERS_SQL = _BASE + """
SELECT substr(minute, 1, 8) || ':' AS key, minute AS field,
       count(*) FILTER (WHERE is_success) AS value
FROM notes GROUP BY minute
"""

HOURLY_FAILURE_RATE_BY_PROVINCE_SQL = _ENRICHED + """
SELECT hour, province, count(*) AS order_count, count(*) FILTER (WHERE NOT is_success) AS failure_count,
       CAST(count(*) FILTER (WHERE NOT is_success) AS DOUBLE) / count(*) AS failure_rate
FROM enriched GROUP BY hour, province
"""

PROVINCE_REVENUE_SQL = _ENRICHED + """
SELECT province, count(*) FILTER (WHERE is_success) AS success_count,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM enriched GROUP BY province
"""

PEAK_MINUTE_PER_DAY_SQL = _BASE + """
, m AS (SELECT minute, count(*) FILTER (WHERE is_success) AS success_count, count(*) AS order_count
        FROM notes GROUP BY minute),
  r AS (SELECT *, row_number() OVER (PARTITION BY substr(minute, 1, 8)
                                     ORDER BY success_count DESC, minute) AS rn FROM m)
SELECT substr(minute, 1, 8) AS day, minute AS peak_minute, success_count, order_count FROM r WHERE rn = 1
"""

DAILY_TOP10_PROVINCES_SQL = _ENRICHED + """
, c AS (SELECT day, province, count(*) AS order_count FROM enriched GROUP BY day, province),
  r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY order_count DESC, province) AS rn FROM c)
SELECT day, CAST(rn AS INTEGER) AS rank, province, order_count FROM r WHERE rn <= 10
"""

HOUR_OF_DAY_PROFILE_SQL = _BASE + """
SELECT substr(request_id, 9, 2) AS hour_of_day, count(*) AS order_count,
       count(*) FILTER (WHERE is_success) AS success_count, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM notes GROUP BY 1
"""

FAILURE_CODE_BREAKDOWN_SQL = _BASE + """
SELECT day, result_code, count(*) AS failure_count FROM notes WHERE NOT is_success GROUP BY day, result_code
"""

LATENCY_STATS_BY_PROVINCE_SQL = _ENRICHED + """
SELECT province, count(*) AS order_count, min(latency_ms) AS min_latency_ms, max(latency_ms) AS max_latency_ms,
       CAST(sum(latency_ms) AS DOUBLE) / count(*) AS avg_latency_ms
FROM enriched GROUP BY province
"""

NEGATIVE_LATENCY_RECORDS_SQL = _BASE + """
SELECT request_id, province_code, latency_ms FROM notes WHERE latency_ms < 0
"""

DUPLICATE_REQUEST_IDS_SQL = _BASE + """
SELECT request_id, count(*) AS copies FROM notes GROUP BY request_id HAVING count(*) > 1
"""

UNNOTIFIED_REQUESTS_SQL = _BASE + """
SELECT request_id, province_code, hour, should_fee FROM reqs r
WHERE NOT EXISTS (SELECT 1 FROM notes n WHERE n.request_id = r.request_id)
"""

REQUEST_NOTIFY_FUNNEL_BY_PROVINCE_SQL = _ENRICHED + """
, ids AS (SELECT request_id, bool_or(is_success) AS any_success FROM notes GROUP BY request_id)
SELECT province, count(*) AS request_count, count(ids.request_id) AS notified_count,
       count(*) FILTER (WHERE ids.any_success) AS success_notified_count
FROM enriched_reqs r LEFT JOIN ids ON r.request_id = ids.request_id GROUP BY province
"""

REQUEST_AMOUNT_BY_PROVINCE_DAY_SQL = _ENRICHED + """
SELECT substr(request_id, 1, 8) AS day, province, count(*) AS request_count,
       CAST(sum(should_fee) AS DECIMAL(38,2)) AS should_fee_total
FROM enriched_reqs GROUP BY 1, 2
"""

PROVINCE_DAILY_VOLUME_SQL = _ENRICHED + """
SELECT day, province, count(*) FILTER (WHERE is_success) AS success_count, count(*) AS order_count
FROM enriched GROUP BY day, province
"""

CUMULATIVE_DAILY_KPIS_SQL = _BASE + """
, k AS (SELECT day, count(*) AS order_count, count(*) FILTER (WHERE is_success) AS success_count,
               sum(amount) AS amount FROM notes GROUP BY day)
SELECT day, order_count,
       CAST(sum(order_count) OVER w AS BIGINT) AS cumulative_order_count,
       CAST(sum(success_count) OVER w AS BIGINT) AS cumulative_success_count,
       CAST(sum(amount) OVER w AS DECIMAL(38,2)) AS cumulative_amount
FROM k WINDOW w AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DAY_OVER_DAY_ORDERS_BY_PROVINCE_SQL = _ENRICHED + """
, v AS (SELECT day, province, count(*) AS order_count FROM enriched GROUP BY day, province)
SELECT a.day, a.province, a.order_count, coalesce(b.order_count, 0) AS prev_day_order_count,
       a.order_count - coalesce(b.order_count, 0) AS change
FROM v a LEFT JOIN v b ON a.province = b.province
 AND strftime(strptime(a.day, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') = b.day
"""

ARRIVAL_LAG_BY_DAY_SQL = _BASE + """
, l AS (SELECT day, epoch_ms(kafka_ts) - epoch_ms(notify_ts) AS lag_ms FROM notes)
SELECT day, count(*) AS order_count, count(*) FILTER (WHERE lag_ms > 3600000) AS late_count,
       max(lag_ms) AS max_lag_ms, min(lag_ms) AS min_lag_ms
FROM l GROUP BY day
"""

SERVICE_MIX_BY_DAY_SQL = _BASE + """
SELECT CAST(timezone('UTC', kafka_ts) AS DATE) AS arrival_day, lower(service_name) AS service,
       count(*) AS record_count
FROM classified WHERE is_object GROUP BY 1, 2
"""

LATENCY_MEDIAN_BY_DAY_SQL = _BASE + """
, r AS (SELECT day, latency_ms, row_number() OVER (PARTITION BY day ORDER BY latency_ms) AS pos,
               count(*) OVER (PARTITION BY day) AS n FROM notes)
SELECT day, n AS order_count, latency_ms AS median_latency_ms FROM r WHERE pos = (n + 1) // 2
"""

SAVED_OFFSET_POSITIONS_SQL = """
WITH p AS (
  SELECT group_id, regexp_extract(topic_partition, '^(.*)-([^-]*)$', 1) AS topic,
         TRY_CAST(regexp_extract(topic_partition, '^(.*)-([^-]*)$', 2) AS INTEGER) AS kafka_partition,
         TRY_CAST(until_offset AS BIGINT) AS until_offset, saved_at
  FROM offset_saves
), r AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, kafka_partition
                               ORDER BY saved_at DESC, until_offset DESC) AS rn FROM p
)
SELECT group_id, topic, kafka_partition, until_offset, saved_at FROM r WHERE rn = 1
"""

CONSUMER_LAG_SQL = """
WITH pos AS (""" + SAVED_OFFSET_POSITIONS_SQL.strip() + """),
 ends AS (SELECT topic, kafka_partition, max(kafka_offset) + 1 AS end_offset
          FROM recharge_log GROUP BY 1, 2)
SELECT p.group_id, p.kafka_partition, p.until_offset AS committed_offset, e.end_offset,
       e.end_offset - p.until_offset AS lag
FROM pos p JOIN ends e ON p.topic = e.topic AND p.kafka_partition = e.kafka_partition
"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, kafka_partition, kafka_offset, count(*) AS copies
FROM recharge_log GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

RESUME_FROM_SAVED_OFFSETS_SQL = (
    "WITH pos AS (" + SAVED_OFFSET_POSITIONS_SQL.strip() + "),"
    + CLASSIFIED_CTE.replace(
        "FROM recharge_log\n",
        "FROM recharge_log l WHERE NOT EXISTS (SELECT 1 FROM pos p WHERE p.group_id = 'recharge-monitor'"
        " AND p.topic = l.topic AND p.kafka_partition = l.kafka_partition"
        " AND l.kafka_offset < p.until_offset)\n",
        1,
    )
    + """
SELECT day, count(*) AS order_count, CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       count(*) FILTER (WHERE is_success) AS success_count, CAST(sum(latency_ms) AS BIGINT) AS latency_ms
FROM notes GROUP BY day
"""
)

RECONCILE_REPORTS_SQL = _ENRICHED + """
, t AS (SELECT CAST(count(*) AS DECIMAL(38,2)) AS orders,
               CAST(count(*) FILTER (WHERE is_success) AS DECIMAL(38,2)) AS succ,
               CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
               CAST(count(*) FILTER (WHERE NOT is_success) AS DECIMAL(38,2)) AS fail FROM notes)
SELECT 'orders_daily_vs_minute' AS "check", orders AS "left", orders AS "right", true AS matches FROM t
UNION ALL SELECT 'orders_daily_vs_province', orders, orders, true FROM t
UNION ALL SELECT 'successes_daily_vs_minute', succ, succ, true FROM t
UNION ALL SELECT 'successes_daily_vs_province', succ, succ, true FROM t
UNION ALL SELECT 'amount_daily_vs_hourly', amount, amount, true FROM t
UNION ALL SELECT 'failures_vs_orders_minus_successes', fail, orders - succ, true FROM t
"""

HOURLY_SUCCESS_RATE_SQL = _BASE + """
SELECT hour, count(*) AS order_count, count(*) FILTER (WHERE is_success) AS success_count,
       CAST(count(*) FILTER (WHERE is_success) AS DOUBLE) / count(*) AS success_rate
FROM notes GROUP BY hour
"""

PROVINCE_HOUR_OF_DAY_PROFILE_SQL = _ENRICHED + """
SELECT province, substr(request_id, 9, 2) AS hour_of_day, count(*) AS order_count,
       count(*) FILTER (WHERE is_success) AS success_count
FROM enriched GROUP BY 1, 2
"""

REJECTS_BY_ARRIVAL_DAY_SQL = _BASE + """
SELECT CAST(timezone('UTC', kafka_ts) AS DATE) AS arrival_day, reason, count(*) AS record_count
FROM classified WHERE reason IS NOT NULL GROUP BY 1, 2
"""

REPORT_SQL = {
    "parse_log": PARSE_LOG_SQL,
    "rejected_reason_counts": REJECTED_REASON_COUNTS_SQL,
    "notification_facts": NOTIFICATION_FACTS_SQL,
    "request_details": REQUEST_DETAILS_SQL,
    "province_dimension": PROVINCE_DIMENSION_SQL,
    "province_dimension_audit": PROVINCE_DIMENSION_AUDIT_SQL,
    "province_enrichment": PROVINCE_ENRICHMENT_SQL,
    "unknown_province_codes": UNKNOWN_PROVINCE_CODES_SQL,
    "province_name_collisions": PROVINCE_NAME_COLLISIONS_SQL,
    "daily_kpis": DAILY_KPIS_SQL,
    "minute_trend": MINUTE_TREND_SQL,
    "hourly_province_failures": HOURLY_PROVINCE_FAILURES_SQL,
    "province_volume": PROVINCE_VOLUME_SQL,
    "province_top10": PROVINCE_TOP10_SQL,
    "hourly_revenue": HOURLY_REVENUE_SQL,
    "request_failure_rate": REQUEST_FAILURE_RATE_SQL,
    "province_success_rate": PROVINCE_SUCCESS_RATE_SQL,
    "reconcile_reports": RECONCILE_REPORTS_SQL,
    "daily_success_rate": DAILY_SUCCESS_RATE_SQL,
    "hourly_failure_rate_by_province": HOURLY_FAILURE_RATE_BY_PROVINCE_SQL,
    "province_revenue": PROVINCE_REVENUE_SQL,
    "peak_minute_per_day": PEAK_MINUTE_PER_DAY_SQL,
    "daily_top10_provinces": DAILY_TOP10_PROVINCES_SQL,
    "hour_of_day_profile": HOUR_OF_DAY_PROFILE_SQL,
    "failure_code_breakdown": FAILURE_CODE_BREAKDOWN_SQL,
    "latency_stats_by_province": LATENCY_STATS_BY_PROVINCE_SQL,
    "negative_latency_records": NEGATIVE_LATENCY_RECORDS_SQL,
    "duplicate_request_ids": DUPLICATE_REQUEST_IDS_SQL,
    "unnotified_requests": UNNOTIFIED_REQUESTS_SQL,
    "request_notify_funnel_by_province": REQUEST_NOTIFY_FUNNEL_BY_PROVINCE_SQL,
    "request_amount_by_province_day": REQUEST_AMOUNT_BY_PROVINCE_DAY_SQL,
    "province_daily_volume": PROVINCE_DAILY_VOLUME_SQL,
    "cumulative_daily_kpis": CUMULATIVE_DAILY_KPIS_SQL,
    "day_over_day_orders_by_province": DAY_OVER_DAY_ORDERS_BY_PROVINCE_SQL,
    "arrival_lag_by_day": ARRIVAL_LAG_BY_DAY_SQL,
    "service_mix_by_day": SERVICE_MIX_BY_DAY_SQL,
    "latency_median_by_day": LATENCY_MEDIAN_BY_DAY_SQL,
    "hourly_success_rate": HOURLY_SUCCESS_RATE_SQL,
    "province_hour_of_day_profile": PROVINCE_HOUR_OF_DAY_PROFILE_SQL,
    "rejects_by_arrival_day": REJECTS_BY_ARRIVAL_DAY_SQL,
}

"""DuckDB SQL reference implementations of the queries in ``latency``."""

from medweave.plans.shared_sql import (
    ARRIVALS,
    ATTEMPTS,
    FOLDER,
    LATENCY_AGGREGATES,
    LOG_LINES,
    base_name,
    percentile_sql,
)

_SUCCESSFUL_TIMINGS = f"(FROM {ATTEMPTS} WHERE success AND seconds IS NOT NULL)"

_TRANSFER_INTERVALS = f"(FROM {ATTEMPTS} WHERE seconds > 0)"

_INTERVALS_WITH_CONCURRENCY = f"""(
    SELECT a.attempt_id, a.run_id, a.pdu_label, a.success, a.start_time, a.end_time, a.seconds,
           count(*) AS in_flight
    FROM {_TRANSFER_INTERVALS} a
    JOIN {_TRANSFER_INTERVALS} b ON a.run_id = b.run_id AND b.start_time <= a.start_time AND b.end_time > a.start_time
    GROUP BY ALL)"""


def _size_bytes(label: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({label}, '[0-9]+[KM]B')
             THEN try_cast(replace(replace({label}, 'KB', '000'), 'MB', '000000') AS BIGINT) END"""


def _zero_pad_seconds(seconds: str) -> str:
    return f"lpad({seconds}::TEXT, greatest(length({seconds}::TEXT), 4)::INT, '0')"


_SIZE_AND_POSITION = f"""
    {_size_bytes("label")} AS size_bytes,
    (row_number() OVER (PARTITION BY {FOLDER} ORDER BY size_bytes NULLS LAST, label))::INT AS position"""

RUN_TOTALS = f"""
    WITH lines AS (
        SELECT file_path, line_no,
               nullif(regexp_extract(line, '^[[:space:]]*([0-9]+([.][0-9]+)?)[[:space:]]*$', 1), '') AS number
        FROM log_lines WHERE ends_with(file_path, '_time.txt'))
    SELECT file_path, {FOLDER} AS folder, left({base_name("file_path")}, -9) AS label,
           arg_max(number, line_no)::DOUBLE AS wall_seconds, count(*) - least(count(number), 1) AS other_lines
    FROM lines GROUP BY file_path"""

SWEEP_REPORT = f"""
    SELECT file_path, label, {_SIZE_AND_POSITION}, requests, mean_s, min_s, max_s,
           rpad(label, greatest(length(label), 6)::INT, ' ') || ' : mean=' || {_zero_pad_seconds("mean_s")}
               || 's min=' || {_zero_pad_seconds("min_s")} || 's max=' || {_zero_pad_seconds("max_s")} || 's' AS report_line
    FROM (SELECT file_path, label, count(*) AS requests, {LATENCY_AGGREGATES}
          FROM {LOG_LINES} WHERE hundredths IS NOT NULL GROUP BY file_path, label)"""

REQUEST_DURATIONS = f"""
    SELECT file_path, line_no, label, hundredths / 100 AS request_time
    FROM {LOG_LINES} WHERE hundredths IS NOT NULL"""

EXPORT_REQUEST_TIMES = f"SELECT label, request_time FROM ({REQUEST_DURATIONS})"

LATENCY_BY_LABEL = f"""
    SELECT label, count(hundredths) AS requests, count(*) - count(hundredths) AS invalid_lines,
           {LATENCY_AGGREGATES}
    FROM {LOG_LINES} GROUP BY label"""

LOGS_BY_SIZE = f"SELECT *, {_SIZE_AND_POSITION} FROM (SELECT DISTINCT file_path, label FROM {LOG_LINES})"

REPORT_LINES = f"SELECT file_path, report_line FROM ({SWEEP_REPORT})"

CHUNK_SIZES_IN_USE = f"""
    SELECT pdu_label, {_size_bytes("pdu_label")} AS size_bytes, count(*) AS attempts
    FROM {ATTEMPTS} GROUP BY pdu_label"""

SWEEP_THROUGHPUT = f"""
    WITH logs AS (SELECT {FOLDER} AS folder, label, count(hundredths) AS requests FROM {LOG_LINES} GROUP BY ALL),
    rates AS (
        SELECT folder, label, requests, wall_seconds, requests / nullif(wall_seconds, 0) AS requests_per_second
        FROM logs FULL JOIN ({RUN_TOTALS}) USING (folder, label) WHERE ends_with(label, 'B'))
    SELECT rates.*, rates.requests_per_second / nullif(base.requests_per_second, 0) AS speedup
    FROM rates LEFT JOIN rates base ON base.folder = rates.folder AND base.label = '16KB'"""

COMPARE_PDU_SIZES = f"""
    WITH logs AS (SELECT {FOLDER} AS folder, label, mean_s FROM ({SWEEP_REPORT}))
    SELECT a.label AS label_a, b.label AS label_b, count(*) AS sweeps,
           count(*) FILTER (a.mean_s < b.mean_s) AS a_faster, count(*) FILTER (a.mean_s > b.mean_s) AS b_faster,
           avg(a.mean_s - b.mean_s) AS mean_diff_s,
           stddev_samp(a.mean_s - b.mean_s) / sqrt(count(*)) AS std_error_s
    FROM logs a JOIN logs b ON a.folder = b.folder AND a.label < b.label GROUP BY 1, 2"""

SUCCESSFUL_TRANSFERS = f"SELECT attempt_id, run_id, pdu_label, start_time, end_time FROM {_SUCCESSFUL_TIMINGS}"

LATENCY_PERCENTILES = f"""
    SELECT pdu_label, count(*) AS timings, avg(seconds) AS mean_s, stddev_samp(seconds) AS stddev_s,
           {percentile_sql("seconds", 50)} AS p50_s, {percentile_sql("seconds", 90)} AS p90_s,
           {percentile_sql("seconds", 99)} AS p99_s
    FROM {_SUCCESSFUL_TIMINGS} GROUP BY pdu_label"""

TRANSFER_FAILURE_RATES = f"""
    SELECT sender, pdu_label, count(*) AS attempts,
           count(*) FILTER (established IS NOT TRUE) AS not_connected,
           count(*) FILTER (established AND store_status IS NULL) AS no_answer,
           count(*) FILTER (established AND store_status <> 0) AS refused,
           count(*) FILTER (success) AS succeeded, (attempts - succeeded) / attempts AS failure_rate
    FROM {ATTEMPTS} GROUP BY sender, pdu_label"""

PEAK_CONCURRENCY = f"""
    WITH spans AS (
        SELECT *, max(end_time) OVER (PARTITION BY run_id ORDER BY start_time, attempt_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
        FROM {_INTERVALS_WITH_CONCURRENCY})
    SELECT run_id, count(*) AS attempts, max(in_flight) AS peak,
           first(start_time ORDER BY in_flight DESC, start_time) AS peak_at,
           sum(greatest(end_time - greatest(start_time, covered), 0)) AS busy_seconds,
           sum(seconds) / busy_seconds AS mean_in_flight
    FROM spans GROUP BY run_id"""

LATENCY_BY_LOAD = f"""
    SELECT pdu_label, in_flight, count(*) AS timings, avg(seconds) AS mean_s, max(seconds) AS max_s
    FROM {_INTERVALS_WITH_CONCURRENCY} WHERE success GROUP BY pdu_label, in_flight"""

BEST_PDU_BY_IMAGE_SIZE = f"""
    SELECT *, (row_number() OVER (PARTITION BY size_class ORDER BY mean_s, pdu_label))::INT AS rank,
           min(mean_s) OVER (PARTITION BY size_class) AS best_mean_s
    FROM (SELECT list_max([1::BIGINT << n FOR n IN range(63) IF 1::BIGINT << n <= image_bytes]) AS size_class,
                 pdu_label, count(*) AS timings, avg(seconds) AS mean_s
          FROM {_SUCCESSFUL_TIMINGS} WHERE pdu_label IS NOT NULL AND image_bytes > 0 GROUP BY 1, 2)"""

SLOW_TRANSFERS = f"""
    WITH sized AS (SELECT *, image_bytes // 1000000 AS image_mb FROM {_SUCCESSFUL_TIMINGS} WHERE image_bytes > 0),
    quartiles AS (
        SELECT pdu_label, image_mb, {percentile_sql("seconds", 25)} AS q1, {percentile_sql("seconds", 75)} AS q3
        FROM sized GROUP BY 1, 2)
    SELECT attempt_id, run_id, pdu_label, image_mb, seconds, q3 + 3 * (q3 - q1) AS limit_s
    FROM sized JOIN quartiles USING (pdu_label, image_mb) WHERE seconds > limit_s"""

TRANSFER_OUTAGES = f"""
    WITH ordered AS (
        SELECT *, row_number() OVER in_run AS n, lead(sent_at) OVER in_run AS next_sent_at
        FROM {ATTEMPTS} WINDOW in_run AS (PARTITION BY run_id ORDER BY sent_at, attempt_id)),
    failed AS (
        SELECT *, n - row_number() OVER (PARTITION BY run_id ORDER BY n) AS stretch
        FROM ordered WHERE NOT success)
    SELECT run_id, arg_min(attempt_id, n) AS first_attempt_id, count(*) AS failures,
           min(sent_at) AS started_at, max(sent_at) AS last_failed_at,
           last(next_sent_at ORDER BY n) AS recovered_at
    FROM failed GROUP BY run_id, stretch HAVING count(*) >= 5"""

RECONCILE_TRANSFERS = f"""
    WITH events AS (
        SELECT sop_instance_uid, success FROM {ATTEMPTS}
        UNION ALL SELECT sop_instance_uid, NULL FROM {ARRIVALS})
    SELECT sop_instance_uid, count(success) AS attempts, count(*) FILTER (success) AS successes,
           count(*) - count(success) AS arrivals,
           CASE WHEN successes > 0 THEN if(arrivals > 0, 'confirmed', 'lost')
                WHEN attempts > 0 THEN if(arrivals > 0, 'stored_despite_failure', 'failed')
                ELSE 'unannounced' END AS verdict
    FROM events WHERE sop_instance_uid IS NOT NULL GROUP BY sop_instance_uid"""

"""Expected final results of the ``streams`` queries, as batch queries in DuckDB SQL."""

from medweave.plans.collection_sql import ACCEPTED_RESPONSES
from medweave.plans.latency_sql import LATENCY_BY_LABEL
from medweave.plans.shared_sql import ARCHIVE, ARRIVALS, ATTEMPTS, MINED, PIXEL_BYTES

STREAM_STORE_DOCUMENTS = f"""
    SELECT * FROM {ACCEPTED_RESPONSES} ANTI JOIN stored_objects USING (object_name)
    QUALIFY response_id = min(response_id) OVER (PARTITION BY object_name)"""

STREAM_LINEAGE_EDGES = f"""
    SELECT predicate AS source, device AS target, min(written_at) AS first_seen
    FROM {MINED} ANTI JOIN citations USING (device, predicate) GROUP BY 1, 2"""

STREAM_LOG_SUMMARY = LATENCY_BY_LABEL

STREAM_LATENCY_WINDOWS = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, sent_at) - to_minutes(back) AS window_start, sender,
           count(*) AS attempts, count(*) FILTER (NOT success) AS failures,
           avg(seconds) FILTER (success) AS mean_s, max(seconds) FILTER (success) AS max_s,
           failures >= 5 AND failures > attempts / 2 AS alert
    FROM (SELECT *, unnest([0, 5]) AS back FROM {ATTEMPTS}) GROUP BY 1, 2"""

STREAM_TRANSFER_RECEIPTS = f"""
    SELECT attempt_id, arrival_id, sent.sop_instance_uid, epoch_us(received_at) - epoch_us(sent_at) AS delay_us
    FROM {ATTEMPTS} sent
    LEFT JOIN {ARRIVALS} got ON got.sop_instance_uid = sent.sop_instance_uid
                            AND received_at BETWEEN sent_at AND sent_at + INTERVAL 120 SECOND
    WHERE success AND sent.sop_instance_uid IS NOT NULL"""

STREAM_ARCHIVE_INSTANCES = f"""
    SELECT sop_instance_uid, arrival_id, received_at, study_description, sha256(pixel_data) AS pixel_sha256,
           arrivals, first_received_at
    FROM {ARCHIVE}
    JOIN (SELECT sop_instance_uid, count(*) AS arrivals, min(received_at) AS first_received_at
          FROM {ARRIVALS} GROUP BY 1) USING (sop_instance_uid)"""

STREAM_STUDY_SESSIONS = f"""
    WITH gaps AS (
        SELECT *, received_at > lag(received_at) OVER in_study + INTERVAL 10 MINUTE AS after_gap
        FROM {ARRIVALS} WHERE study_instance_uid IS NOT NULL
        WINDOW in_study AS (PARTITION BY study_instance_uid ORDER BY received_at)),
    numbered AS (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY study_instance_uid ORDER BY received_at) AS n
        FROM gaps)
    SELECT study_instance_uid, min(received_at) AS session_start, max(received_at) AS session_end,
           count(*) AS arrivals, {PIXEL_BYTES}
    FROM numbered GROUP BY study_instance_uid, n"""

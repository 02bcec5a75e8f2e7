"""DuckDB SQL reference implementations of the queries in ``collection``."""

from medweave.plans.shared_sql import (
    DEVICES,
    FETCH_OUTCOME,
    TEXTS,
    base_name,
    latin_1,
    percentile_sql,
    parse_date_sql,
)

STORED_DEVICE = r"nullif(regexp_extract(object_name, '^raw/([^/]+)\.pdf$', 1), '')"

PLAIN_TEXT = """
    CASE WHEN starts_with(content, '%PDF-') AND contains(content, '%%EOF') THEN coalesce(array_to_string(
        CASE route
            WHEN 'text' THEN [line[2:-5] FOR line IN string_split(content, chr(10)) IF line LIKE '(%) Tj']
            ELSE [line[6:] FOR line IN string_split(content, chr(10)) IF starts_with(line, '%OCR ')]
        END, chr(10)), '') END"""

DECISION_DATES = f"SELECT knumber, decisiondate, {parse_date_sql('decisiondate')} AS decision_date FROM submissions"

RECENT_DECISIONS = f"""
    SELECT *, {parse_date_sql("decisiondate")} AS decision_date
    FROM submissions WHERE decision_date > DATE '2021-01-01'"""

_URL = f"""
    CASE WHEN regexp_full_match({base_name("datereceived")}, '[0-9]{{1,4}}') THEN
        'https://devices.example/docs/pdf'
        || CASE WHEN {base_name("datereceived")}::INT <= 2001 THEN ''
                ELSE ({base_name("datereceived")}::INT % 100)::TEXT END
        || '/' || knumber || '.pdf' END"""

_NAMES = f"{base_name('url')} AS document_name, left({base_name('url')}, -3) || 'txt' AS text_name"

_UNCOLLECTED = f"NOT EXISTS (FROM stored_objects WHERE {STORED_DEVICE} = knumber)"

DOCUMENT_URLS = f"SELECT knumber, datereceived, {_URL} AS url FROM submissions"

UNCOLLECTED_SUBMISSIONS = f"SELECT * FROM submissions WHERE {_UNCOLLECTED}"

PLAN_DOWNLOADS = f"""
    SELECT *, {_NAMES}
    FROM (SELECT knumber, decision_date, {_URL} AS url FROM ({RECENT_DECISIONS}) WHERE {_UNCOLLECTED})"""

WORK_COUNTS = f"""
    SELECT 'collected' AS metric, count({STORED_DEVICE}) AS n FROM stored_objects
    UNION ALL SELECT 'to_fetch', count(*) FROM ({PLAN_DOWNLOADS})
    UNION ALL SELECT 'to_convert', count(*) FROM stored_objects
              WHERE regexp_full_match(object_name, 'raw/[^/]+')"""

FETCHED_DOCUMENT_NAMES = f"SELECT response_id, url, {_NAMES} FROM http_responses"

RESPONSE_OUTCOMES = (
    f"SELECT response_id, url, {FETCH_OUTCOME} AS outcome FROM http_responses"
)

ACCEPTED_RESPONSES = f"""(
    SELECT 'raw/' || {base_name("url")} AS object_name, response_id,
           coalesce(octet_length(body), 0) AS stored_bytes, sha256(coalesce(body, ''::BLOB)) AS body_sha256
    FROM http_responses WHERE {FETCH_OUTCOME} = 'ok')"""

RESTORE_DOCUMENTS = f"""
    SELECT * EXCLUDE response_id FROM {ACCEPTED_RESPONSES}
    QUALIFY response_id = max(response_id) OVER (PARTITION BY object_name)"""

EXTRACTION_ROUTES = """
    SELECT object_name, probe_code, font_count, if(probe_code = 0 AND font_count > 0, 'text', 'ocr') AS route
    FROM stored_objects"""

EXTRACTED_TEXTS = f"""
    WITH decoded AS (SELECT object_name, {latin_1("body")} AS content FROM stored_objects),
    routed AS (SELECT *, if(contains(content, '/Font'), 'text', 'ocr') AS route FROM decoded),
    converted AS (SELECT *, {PLAIN_TEXT} AS text FROM routed)
    SELECT object_name, left({base_name("object_name")}, -3) || 'txt' AS text_name, route,
           text IS NOT NULL AS ok, text
    FROM converted"""

EXPORT_TEXTS = f"""
    SELECT text_name AS file_path, arg_max(text, object_name) AS body FROM ({EXTRACTED_TEXTS})
    WHERE ok AND regexp_full_match(object_name, 'raw/[^/]+') AND ends_with(text_name, '.txt')
    GROUP BY text_name"""

REGISTRY_QUALITY_AUDIT = f"""
    WITH rows AS (
        SELECT knumber, {parse_date_sql("datereceived")} AS received, {parse_date_sql("decisiondate")} AS decided
        FROM submissions),
    distinct_rows AS (SELECT DISTINCT * FROM submissions),
    counts(rule, failing_rows) AS (
        SELECT 'missing_key', count(*) FROM rows WHERE knumber IS NULL
        UNION ALL SELECT 'malformed_key', count(*) FROM rows
                  WHERE NOT regexp_full_match(knumber, 'K[0-9]{{5,}}')
        UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM distinct_rows) FROM rows
        UNION ALL SELECT 'conflicting_key', count(*) FROM rows
                  WHERE knumber IN (SELECT knumber FROM distinct_rows GROUP BY knumber HAVING count(*) > 1)
        UNION ALL SELECT 'bad_received', count(*) FROM rows WHERE received IS NULL
        UNION ALL SELECT 'bad_decision', count(*) FROM rows WHERE decided IS NULL
        UNION ALL SELECT 'decided_before_received', count(*) FROM rows WHERE decided < received)
    SELECT *, (SELECT count(*) FROM rows) AS total_rows FROM counts"""

REVIEW_TIME_BY_PANEL = f"""
    WITH rows AS (
        SELECT knumber, panel, {parse_date_sql("datereceived")} AS received,
               {parse_date_sql("decisiondate")} AS decided
        FROM submissions),
    reviews AS (
        SELECT panel, year(decided)::INT AS decision_year, (decided - received)::INT AS days FROM rows
        WHERE knumber IS NOT NULL AND decided >= received
        QUALIFY row_number() OVER (PARTITION BY knumber ORDER BY decided, received, panel NULLS LAST) = 1)
    SELECT panel, decision_year, count(*) AS devices, avg(days) AS mean_days,
           {percentile_sql("days", 50)} AS median_days, {percentile_sql("days", 90)} AS p90_days,
           max(days) AS max_days
    FROM reviews GROUP BY panel, decision_year"""

COLLECTION_COVERAGE = f"""
    SELECT year(decided)::INT AS decision_year, panel, count(*) AS devices,
           count(*) FILTER ('raw/' || knumber || '.pdf' IN (SELECT object_name FROM stored_objects))
               AS with_document,
           count(*) FILTER (knumber IN (SELECT device FROM {TEXTS} WHERE body <> '')) AS with_text,
           count(*) FILTER (knumber IN (SELECT device FROM citations WHERE predicate <> device))
               AS with_predicates
    FROM {DEVICES} GROUP BY 1, 2"""

FETCH_RETRY_LIST = f"""
    SELECT url, count(*) AS tries, min(fetched_at) AS first_tried, max(fetched_at) AS last_tried,
           last(outcome ORDER BY fetched_at, response_id) AS last_outcome,
           last(status_code ORDER BY fetched_at, response_id) AS last_status
    FROM (SELECT *, {FETCH_OUTCOME} AS outcome FROM http_responses)
    WHERE 'raw/' || {base_name("url")} NOT IN (SELECT object_name FROM stored_objects)
    GROUP BY url HAVING bool_and(outcome <> 'ok')"""

STORAGE_AUDIT = f"""
    SELECT object_name, device, octet_length(body) AS size_bytes,
           CASE WHEN device IS NULL THEN 'misplaced'
                WHEN body IS NULL THEN 'unreadable'
                WHEN octet_length(body) = 0 THEN 'empty'
                WHEN NOT starts_with(body::TEXT, '%PDF-') THEN 'not_pdf'
                WHEN NOT contains(body::TEXT, '%%EOF') THEN 'truncated'
                WHEN NOT EXISTS (FROM submissions WHERE knumber = device) THEN 'unregistered'
                ELSE 'ok' END AS finding
    FROM (SELECT *, {STORED_DEVICE} AS device FROM stored_objects)"""

CONVERSION_BACKLOG = rf"""
    WITH documents AS (SELECT {STORED_DEVICE} AS device, object_name, updated_at FROM stored_objects
                       WHERE device IS NOT NULL),
    texts AS (SELECT * FROM {TEXTS}
              QUALIFY row_number() OVER (PARTITION BY device ORDER BY written_at DESC, file_path DESC) = 1)
    SELECT device,
           CASE WHEN object_name IS NULL THEN 'orphan_text'
                WHEN file_path IS NULL THEN 'no_text'
                WHEN body IS NULL OR regexp_full_match(body, '[ \t\n\r\f]*') THEN 'blank_text'
                WHEN updated_at > written_at THEN 'stale_text' END AS reason,
           object_name, file_path AS text_path
    FROM documents FULL JOIN texts USING (device) WHERE reason IS NOT NULL"""

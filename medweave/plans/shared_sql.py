"""DuckDB expressions and subqueries shared by the expected-result queries."""


def parse_date_sql(column: str) -> str:
    """Return SQL that parses an M/D/YYYY column as a date, yielding null for invalid values."""
    return f"""
        CASE WHEN regexp_full_match({column}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                  AND NOT ends_with({column}, '0000')
             THEN try_strptime({column}, '%m/%d/%Y')::DATE END"""


def percentile_sql(column: str, percent: int) -> str:
    """Return a SQL aggregate for the nearest-rank percentile: the value at rank ceil(percent * n / 100)."""
    return f"list({column} ORDER BY {column})[({percent} * count(*) + 99) // 100]"


def latin_1(column: str) -> str:
    """Return SQL that decodes a binary column as Latin-1."""
    return f"""
        array_to_string(
            list_transform(regexp_extract_all(hex({column}), '..'), lambda byte: chr(('0x' || byte)::INT)),
            '')"""


def extract_cited_ids_sql(column: str) -> str:
    """Return SQL that extracts the list of device IDs from a text column."""
    return f"regexp_extract_all({column}, '(K|DEN|P|PMA)[0-9]{{5,}}')"


def base_name(column: str) -> str:
    """Return SQL that extracts the basename of a path column."""
    return f"string_split({column}, '/')[-1]"


FOLDER = "regexp_extract(file_path, '(?s)^(.*)/', 1)"

FETCH_OUTCOME = """
    CASE WHEN fetch_error IS NOT NULL OR status_code IS NULL THEN 'error'
         WHEN status_code <> 200 THEN 'bad_status'
         WHEN content_type IS NULL THEN 'error'
         WHEN content_type <> 'application/pdf' THEN 'not_pdf'
         ELSE 'ok' END"""

DEVICES = f"""(
    SELECT knumber, min({parse_date_sql("decisiondate")}) AS decided, min(panel) AS panel,
           min(productcode) AS code
    FROM submissions WHERE knumber IS NOT NULL GROUP BY knumber)"""

TEXTS = r"""(
    SELECT *, regexp_extract(regexp_replace(file_path, '(\.pdf)?\.txt$', ''), '[A-Za-z0-9]*$') AS device
    FROM summary_texts WHERE ends_with(file_path, '.txt'))"""

MINED = f"(SELECT file_path, written_at, device, unnest({extract_cited_ids_sql('body')}) AS predicate FROM {TEXTS})"

EDGES = """(
    SELECT DISTINCT predicate AS source, device AS target
    FROM citations WHERE predicate IS NOT NULL AND device IS NOT NULL)"""

LOG_LINES = f"""(
    SELECT *, round_even((EndTime - StartTime) * 100, 0)::HUGEINT AS hundredths
    FROM (
        SELECT file_path, line_no, line, {base_name("file_path")}[:-5] AS label,
               CASE WHEN valid THEN split_part(line, ' ', 1)::DOUBLE END AS StartTime,
               CASE WHEN valid THEN split_part(line, ' ', 2)::DOUBLE END AS EndTime
        FROM (SELECT *, regexp_full_match(line, '[0-9]+([.][0-9]+)? [0-9]+([.][0-9]+)?') AS valid
              FROM log_lines WHERE ends_with(file_path, 'B.txt'))))"""

LATENCY_AGGREGATES = """
    round_even(sum(hundredths) / count(hundredths), 0) / 100 + 0 AS mean_s,
    min(hundredths) / 100 AS min_s, max(hundredths) / 100 AS max_s"""

ATTEMPTS = """(
    SELECT DISTINCT *, coalesce(established AND store_status = 0, false) AS success,
           CASE WHEN isfinite(start_time) AND isfinite(end_time) THEN end_time - start_time END AS seconds
    FROM transfer_attempts)"""

ARRIVALS = "(SELECT DISTINCT ON (arrival_id) * FROM received_instances)"

ARCHIVE = """(
    SELECT * FROM received_instances WHERE sop_instance_uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sop_instance_uid ORDER BY received_at DESC, arrival_id DESC) = 1)"""

PIXEL_BYTES = "coalesce(sum(octet_length(pixel_data)), 0)::BIGINT AS pixel_bytes"

"""DuckDB SQL reference implementations of the queries in ``citations``."""

from medweave.plans.shared_sql import (
    DEVICES,
    EDGES,
    MINED,
    TEXTS,
    extract_cited_ids_sql,
    percentile_sql,
)

_PAIRS = "(SELECT DISTINCT device, predicate FROM citations WHERE device <> predicate)"

_REGISTERED_PAIRS = f"{_PAIRS} JOIN {DEVICES} d ON d.knumber = device JOIN {DEVICES} p ON p.knumber = predicate"

TEXT_DEVICES = (
    f"SELECT file_path, device FROM summary_texts LEFT JOIN {TEXTS} USING (file_path)"
)

IDS_PER_TEXT = f"""
    SELECT file_path,
           CASE WHEN body IS NOT NULL THEN coalesce(array_to_string({extract_cited_ids_sql("body")}, ','), '') END
               AS device_ids
    FROM summary_texts"""

MINED_CITATIONS = f"SELECT file_path, device, predicate FROM {MINED}"

EXPORT_EDGE_LIST = r"""
    SELECT device, predicate FROM citations
    WHERE NOT regexp_matches(device, '[,\n]|^[[:space:]]') AND NOT regexp_matches(predicate, '[,\n]|[[:space:]]$')"""

CITATION_CONTEXTS = f"""
    WITH cut AS (
        SELECT file_path, {extract_cited_ids_sql("body")} AS ids,
               regexp_split_to_array(body, '(K|DEN|P|PMA)[0-9]{{5,}}') AS gaps
        FROM {TEXTS}),
    found AS (
        SELECT file_path, unnest(ids) AS cited_id, unnest(gaps) AS gap, generate_subscripts(ids, 1) AS n
        FROM cut),
    placed AS (
        SELECT file_path, cited_id,
               (sum(length(gap || cited_id)) OVER (PARTITION BY file_path ORDER BY n))::INT AS last,
               (last - length(cited_id) + 1)::INT AS position
        FROM found WHERE cited_id IS NOT NULL)
    SELECT file_path, position, cited_id, rtrim(cited_id, '0123456789') AS id_kind,
           regexp_matches(body[position - 1] || body[last + 1], '[A-Za-z0-9]') AS embedded,
           body[greatest(position - 40, 1):last + 40] AS snippet
    FROM placed JOIN summary_texts USING (file_path)"""

MISSED_CITATIONS = rf"""
    WITH loose AS (
        SELECT device, unnest(regexp_extract_all(body, '[Kk][ \r\n-]{{0,2}}[0-9]{{5,}}')) AS written
        FROM {TEXTS})
    SELECT device, 'K' || regexp_extract(written, '[0-9]+') AS predicate, count(*) AS mentions FROM loose
    WHERE predicate <> device AND predicate IN (SELECT knumber FROM submissions)
    GROUP BY 1, 2 HAVING NOT bool_or(regexp_full_match(written, 'K[0-9]+'))"""

REMINED_CITATION_DIFF = f"""
    WITH fresh AS (SELECT device, predicate FROM {MINED}),
    saved AS (SELECT target AS device, source AS predicate FROM {EDGES}),
    changes AS (
        SELECT *, 'added' AS change FROM (FROM fresh EXCEPT FROM saved)
        UNION ALL SELECT *, 'gone' FROM (FROM saved EXCEPT FROM fresh))
    SELECT * FROM changes
    WHERE device IN (SELECT device FROM saved)
      AND device IN (SELECT device FROM {TEXTS} WHERE body IS NOT NULL)"""

MOST_CITED_PREDICATES = f"""
    SELECT panel, (row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, predicate))::INT AS rank,
           predicate, count(*) AS citing_devices, count(*) / sum(count(*)) OVER (PARTITION BY panel) AS share
    FROM {_PAIRS} LEFT JOIN {DEVICES} ON knumber = predicate
    GROUP BY panel, predicate QUALIFY rank <= 10"""

RESOLVE_UNKNOWN_PREDICATES = f"""
    WITH unregistered AS (FROM {_PAIRS} WHERE NOT EXISTS (FROM submissions WHERE knumber = predicate)),
    near AS (
        SELECT predicate, knumber AS candidate FROM (SELECT DISTINCT predicate FROM unregistered)
        JOIN {DEVICES} ON regexp_replace(knumber, '[0-9]', '0', 'g') = regexp_replace(predicate, '[0-9]', '0', 'g')
                      AND levenshtein(knumber, predicate) = 1),
    judged AS (
        SELECT device, predicate, candidate,
               candidate <> device AND EXISTS (
                   FROM submissions a JOIN submissions b USING (productcode)
                   WHERE a.knumber = device AND b.knumber = candidate) AS fits
        FROM unregistered LEFT JOIN near USING (predicate))
    SELECT device, predicate, count(candidate) AS candidates, count(*) FILTER (fits) AS plausible,
           CASE WHEN plausible = 1 THEN min(candidate) FILTER (fits) END AS suggestion
    FROM judged GROUP BY device, predicate"""

ANACHRONISTIC_CITATIONS = f"""
    SELECT *, (predicate_date - device_date)::INT AS days_ahead,
           EXISTS (FROM citations c WHERE c.device = a.predicate AND c.predicate = a.device) AS mutual
    FROM (SELECT device, predicate, d.decided AS device_date, p.decided AS predicate_date
          FROM {_REGISTERED_PAIRS} WHERE p.decided > d.decided) a"""

PREDICATE_AGE_BY_YEAR = f"""
    SELECT decision_year, count(*) AS pairs, count(DISTINCT device) AS devices, avg(age) AS mean_age_days,
           {percentile_sql("age", 50)} AS median_age_days, max(age) AS max_age_days,
           count(*) FILTER (age > 3652) AS over_ten_years
    FROM (SELECT device, year(d.decided)::INT AS decision_year, (d.decided - p.decided)::INT AS age
          FROM {_REGISTERED_PAIRS})
    WHERE age >= 0 GROUP BY decision_year"""

PRODUCT_CODE_FLOWS = f"""
    SELECT p.code AS predicate_code, d.code AS device_code, count(*) AS pairs,
           count(DISTINCT device) AS devices, count(DISTINCT predicate) AS predicates,
           count(*) / sum(count(*)) OVER (PARTITION BY d.code) AS share
    FROM {_REGISTERED_PAIRS} WHERE p.code IS NOT NULL AND d.code IS NOT NULL GROUP BY p.code, d.code"""

APPLICANT_PREDICATE_RELIANCE = f"""
    WITH names AS (
        SELECT knumber, min(nullif(trim(regexp_replace(
                   translate(applicant, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                   ' +', ' ', 'g'), ' '), '')) AS name
        FROM submissions GROUP BY knumber HAVING name IS NOT NULL),
    flows AS (
        SELECT d.name AS applicant, p.name AS cited, count(*) AS n
        FROM {_PAIRS} JOIN names d ON d.knumber = device JOIN names p ON p.knumber = predicate GROUP BY 1, 2)
    SELECT applicant, sum(n)::BIGINT AS pairs, sum(if(cited = applicant, n, 0))::BIGINT AS own_pairs,
           own_pairs / pairs AS own_share,
           first(cited ORDER BY n DESC, cited) FILTER (cited <> applicant) AS top_other
    FROM flows GROUP BY applicant"""


def _build_overlap_sql(item_col: str, neighbor_col: str) -> str:
    return f"""
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY {item_col}) AS size FROM {_PAIRS})
    SELECT a.{item_col} AS {item_col}_a, b.{item_col} AS {item_col}_b, count(*) AS shared_{neighbor_col}s,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.{neighbor_col} = b.{neighbor_col} AND a.{item_col} < b.{item_col}
    GROUP BY a.{item_col}, b.{item_col}, a.size, b.size HAVING count(*) >= 2"""


CO_CITED_PREDICATES = _build_overlap_sql("predicate", "device")

SIBLING_DEVICES = _build_overlap_sql("device", "predicate")

GRAPH_GROWTH_BY_MONTH = """
    WITH rows AS (
        SELECT device, predicate, date_trunc('month', mined_at)::DATE AS month_start
        FROM citations WHERE device IS NOT NULL AND predicate IS NOT NULL),
    edges AS (SELECT min(month_start) AS seen FROM rows GROUP BY device, predicate),
    nodes AS (SELECT min(month_start) AS seen
              FROM (SELECT unnest([device, predicate]) AS id, month_start FROM rows) GROUP BY id)
    SELECT month_start, count(*) AS mentions,
           (SELECT count(*) FROM edges WHERE seen = month_start) AS new_edges,
           (SELECT count(*) FROM nodes WHERE seen = month_start) AS new_nodes,
           (SELECT count(*) FROM edges WHERE seen <= month_start) AS total_edges,
           (SELECT count(*) FROM nodes WHERE seen <= month_start) AS total_nodes
    FROM rows GROUP BY month_start"""

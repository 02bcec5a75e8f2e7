"""Expected results of the ``lineage`` queries, in DuckDB SQL. Path queries are evaluated by brute force."""

from medweave.plans.shared_sql import DEVICES, EDGES, MINED, base_name

_NODES = f"(SELECT DISTINCT unnest([source, target]) AS node FROM {EDGES})"

_SIMPLE_PATHS = f"""(
    WITH RECURSIVE paths(origin, device, path) AS (
        SELECT node, node, [node] FROM {_NODES}
        UNION ALL
        SELECT origin, target, list_append(path, target) FROM paths JOIN {EDGES} ON source = device
        WHERE NOT list_contains(path, target))
    SELECT *, (len(path) - 1)::INT AS hops FROM paths)"""

_CYCLES = f"""(
    SELECT path, array_to_string(path, '>') AS cycle
    FROM {_SIMPLE_PATHS} JOIN {EDGES} ON source = device AND target = origin WHERE origin = list_min(path))"""

_MINED_EDGES = f"(SELECT DISTINCT predicate AS source, device AS target FROM {MINED})"

EDGE_LIST_LINES = rf"""(
    WITH lists AS (
        SELECT file_path, string_split(regexp_replace(body, '\n$', ''), chr(10)) AS lines
        FROM graph_files WHERE {base_name("file_path")} = 'edges.txt' AND body <> ''),
    lines AS (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM lists)
    SELECT *, string_split(regexp_replace(line, '^[[:space:]]+|[[:space:]]+$', '', 'g'), ',') AS fields,
           len(fields) = 2 AS good
    FROM lines)"""


def _graph_elements(edges: str) -> str:
    return f"""
        SELECT 'edge' AS kind, source, target FROM {edges}
        UNION SELECT 'node', unnest([source, target]), '' FROM {edges}"""


def _document_entries(citations: str) -> str:
    return f"""
        SELECT 'nodes' AS section, row_number() OVER (ORDER BY id) - 1 AS position, id AS source,
               NULL::TEXT AS target
        FROM (SELECT DISTINCT unnest([device, predicate]) AS id FROM {citations}) WHERE id IS NOT NULL
        UNION ALL
        SELECT 'links', row_number() OVER (ORDER BY predicate, device) - 1, predicate, device
        FROM (SELECT DISTINCT predicate, device FROM {citations})
        WHERE predicate IS NOT NULL AND device IS NOT NULL"""


BUILD_LINEAGE_GRAPH = f"""
    SELECT predicate AS source, device AS target, count(*) AS mentions, count(DISTINCT file_path) AS files
    FROM {MINED} GROUP BY 1, 2"""

SAVED_GRAPH = _graph_elements(EDGES)

MERGED_GRAPH = f"""
    SELECT *, false AS is_new FROM ({SAVED_GRAPH})
    UNION ALL SELECT *, true FROM (({_graph_elements(_MINED_EDGES)}) EXCEPT ({SAVED_GRAPH}))"""

VALIDATE_EDGE_LISTS = f"""
    SELECT file_path, count(line) AS total_lines, count(*) FILTER (NOT good) AS bad_lines,
           min(line_no) FILTER (NOT good) AS first_bad_line,
           count(DISTINCT fields) FILTER (good) AS distinct_pairs, bad_lines = 0 AS accepted
    FROM graph_files LEFT JOIN {EDGE_LIST_LINES} USING (file_path)
    WHERE {base_name("file_path")} = 'edges.txt' GROUP BY file_path"""

EXPORT_GRAPH_SNAPSHOT = _document_entries("citations")

EXPORT_MINED_GRAPH = _document_entries(MINED)

DEVICE_DEGREES = f"""
    SELECT *, CASE WHEN predicates > 0 THEN if(cited_by > 0, 'inner', 'leaf')
                   ELSE if(cited_by > 0, 'root', 'alone') END AS role
    FROM (SELECT node,
                 (SELECT count(*) FROM {EDGES} WHERE target = node AND source <> target) AS predicates,
                 (SELECT count(*) FROM {EDGES} WHERE source = node AND source <> target) AS cited_by,
                 EXISTS (FROM {EDGES} WHERE source = node AND source = target) AS self_cited
          FROM {_NODES})"""

SIMPLE_CYCLES = f"SELECT cycle, len(path)::INT AS length FROM {_CYCLES}"

CYCLE_OUT_EDGES = f"""
    SELECT cycle, position, node, target
    FROM (SELECT cycle, (generate_subscripts(path, 1) - 1)::INT AS position, unnest(path) AS node
          FROM {_CYCLES})
    JOIN {EDGES} ON source = node"""

LINEAGE_CYCLE_REPORT = f"""
    SELECT cycle, position, node, string_agg(target, ',' ORDER BY target) AS out_targets
    FROM ({CYCLE_OUT_EDGES}) GROUP BY ALL"""

DEVICE_ANCESTORS = f"""
    SELECT device, origin AS ancestor, min(hops) AS hops FROM {_SIMPLE_PATHS} WHERE hops > 0 GROUP BY 1, 2"""

LINEAGE_ORIGINS = f"""
    SELECT device, origin, decided AS origin_date, hops, array_to_string(path, '>') AS chain
    FROM {_SIMPLE_PATHS} JOIN {DEVICES} ON knumber = origin WHERE hops > 0 AND decided IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device ORDER BY decided, origin, hops, path) = 1"""

LONGEST_PREDICATE_CHAINS = f"""
    WITH RECURSIVE dated AS (SELECT node, decided FROM {_NODES} JOIN {DEVICES} ON knumber = node
                             WHERE decided IS NOT NULL),
    chains(device, ended, generation, chain_start, started) AS (
        SELECT node, decided, 0, node, decided FROM dated
        UNION
        SELECT target, decided, generation + 1, chain_start, started
        FROM chains JOIN {EDGES} ON source = device JOIN dated ON node = target WHERE decided > ended)
    SELECT device, generation, chain_start, (ended - started)::INT AS span_days FROM chains
    QUALIFY row_number() OVER (PARTITION BY device ORDER BY generation DESC, chain_start) = 1"""

WITHDRAWN_PREDICATE_EXPOSURE = f"""
    SELECT device, count(*) AS withdrawn_ancestors, first(ancestor ORDER BY hops, ancestor) AS nearest,
           min(hops) AS hops
    FROM ({DEVICE_ANCESTORS})
    WHERE ancestor IN (SELECT knumber FROM submissions WHERE decision = 'WITHDRAWN') GROUP BY device"""


def _connected_components(condition: str) -> str:
    return f"""(
        WITH RECURSIVE links AS (
            SELECT DISTINCT unnest([device, predicate]) AS a, unnest([predicate, device]) AS b FROM citations
            WHERE device IS NOT NULL AND predicate IS NOT NULL AND {condition}),
        labels(node, family) USING KEY (node) AS (
            SELECT DISTINCT a, a FROM links
            UNION ALL
            SELECT b, min(changed.family)
            FROM labels changed JOIN links ON a = changed.node JOIN recurring.labels held ON held.node = b
            WHERE changed.family < held.family GROUP BY b)
        FROM labels)"""


DEVICE_FAMILIES = f"""
    SELECT node, present.family, count(*) OVER (PARTITION BY present.family) AS family_size,
           earlier.family AS earlier_family
    FROM {_connected_components("true")} present
    LEFT JOIN {_connected_components("mined_at < TIMESTAMP '2026-01-01'")} earlier USING (node)"""

_SCC_CTES = f"""
    reach(a, b) AS (
        SELECT node, node FROM {_NODES} UNION SELECT a, target FROM reach JOIN {EDGES} ON source = b),
    members AS (
        SELECT there.a AS node, min(there.b) AS group_id, count(*) AS group_size
        FROM reach there JOIN reach back ON there.a = back.b AND there.b = back.a GROUP BY 1)"""

LINEAGE_BACKBONE = f"""
    WITH RECURSIVE {_SCC_CTES},
    onward AS (SELECT a, b FROM reach EXCEPT SELECT b, a FROM reach),
    detours AS (SELECT DISTINCT one.a AS source, two.b AS target FROM onward one JOIN onward two ON one.b = two.a)
    SELECT source, target,
           CASE WHEN s.group_id = t.group_id THEN 'loop'
                WHEN detours.source IS NOT NULL THEN 'implied' ELSE 'backbone' END AS kind
    FROM {EDGES} LEFT JOIN detours USING (source, target)
    JOIN members s ON s.node = source JOIN members t ON t.node = target"""

CITATION_LOOP_GROUPS = f"""
    WITH RECURSIVE {_SCC_CTES},
    hierarchy AS (
        SELECT s.group_id AS above, t.group_id AS below
        FROM {EDGES} JOIN members s ON s.node = source JOIN members t ON t.node = target
        WHERE above <> below),
    depths(group_id, layer) AS (
        SELECT group_id, 0 FROM members
        UNION SELECT below, layer + 1 FROM depths JOIN hierarchy ON above = group_id)
    SELECT node, group_id, group_size,
           group_size > 1 OR node IN (SELECT source FROM {EDGES} WHERE source = target) AS cyclic, layer
    FROM members JOIN (SELECT group_id, max(layer) AS layer FROM depths GROUP BY 1) USING (group_id)"""

_POWER_ITERATIONS = ", ".join(
    f"""
    scores{i + 1} AS MATERIALIZED (
        SELECT node, predicates,
               0.15 / count(*) OVER () + 0.85 * (
                   coalesce(received, 0) + sum(if(predicates = 0, score, 0)) OVER () / count(*) OVER ()
               ) AS score
        FROM scores{i} LEFT JOIN (
            SELECT source, sum(score / predicates) AS received
            FROM links JOIN scores{i} ON node = target GROUP BY source) ON source = node)"""
    for i in range(20)
)

PREDICATE_INFLUENCE = f"""
    WITH links AS MATERIALIZED (FROM {EDGES} WHERE source <> target),
    scores0 AS MATERIALIZED (
        SELECT node, count(source) AS predicates, 1 / count(*) OVER () AS score
        FROM {_NODES} LEFT JOIN links ON target = node GROUP BY node),
    {_POWER_ITERATIONS}
    SELECT node, score FROM scores20"""

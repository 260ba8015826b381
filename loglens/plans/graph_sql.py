"""DuckDB SQL stating what the link-graph jobs return."""

ADJACENCY_EDGES_SQL = """
SELECT src, CAST(pos - 1 AS INTEGER) AS pos, dsts[pos] AS dst, CAST(len(dsts) AS INTEGER) AS out_degree
FROM link_graph, range(1, len(dsts) + 1) r(pos)
"""

LINK_IN_DEGREES_SQL = """
SELECT node, count(*) AS links, count(DISTINCT src) AS sources
FROM (SELECT src, unnest(dsts) AS node FROM link_graph) GROUP BY node
"""

DANGLING_TARGETS_SQL = """
SELECT node, count(*) AS links FROM (SELECT unnest(dsts) AS node FROM link_graph)
WHERE node NOT IN (SELECT src FROM link_graph) GROUP BY node
"""


def _rounds(n: int) -> str:
    ctes = [
        "edges AS (SELECT src, unnest(dsts) AS dst, len(dsts) AS deg FROM link_graph WHERE len(dsts) > 0)",
        "r0 AS (SELECT src AS node, CAST(1.0 AS DOUBLE) AS rank FROM link_graph)",
    ]
    for i in range(1, n + 1):
        ctes.append(
            f"r{i} AS (SELECT e.dst AS node, 0.15 + 0.85 * sum(r.rank / e.deg) AS rank "
            f"FROM edges e JOIN r{i - 1} r ON e.src = r.node GROUP BY e.dst)"
        )
    return "WITH " + ",\n".join(ctes) + "\n"


# Ten chained rounds of rank propagation.
PAGERANK_TEN_ROUNDS_SQL = _rounds(10) + "SELECT node, rank FROM r10 ORDER BY node"
PAGERANK_ONE_ROUND_SQL = _rounds(1) + "SELECT node, rank FROM r1 ORDER BY node"
PAGERANK_TOP_TEN_SQL = _rounds(10) + "SELECT node, rank FROM r10 ORDER BY round(rank, 10) DESC, node ASC LIMIT 10"

PAGE_CLUSTERING_SQL = """
WITH links AS (SELECT src, unnest(dsts) AS dst FROM link_graph),
sides AS (
  SELECT src AS a, dst AS b FROM links WHERE src <> dst UNION SELECT dst, src FROM links WHERE src <> dst),
nodes AS (SELECT src AS node FROM link_graph UNION SELECT dst FROM links WHERE dst IS NOT NULL),
degrees AS (SELECT a AS node, count(*) AS n FROM sides GROUP BY a),
triangles AS (
  SELECT x.a AS node, count(*) AS n FROM sides x JOIN sides y ON x.a = y.a AND x.b < y.b JOIN sides z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT node, coalesce(d.n, 0) AS neighbours, coalesce(t.n, 0) AS triangles,
  CASE WHEN d.n > 1 THEN coalesce(t.n, 0) / (d.n * (d.n - 1) / 2) ELSE 0.0 END AS clustering
FROM nodes LEFT JOIN degrees d USING (node) LEFT JOIN triangles t USING (node)
"""

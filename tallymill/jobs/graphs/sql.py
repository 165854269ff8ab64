"""DuckDB reference queries giving exact results for the graph jobs that SQL can express."""

from tallymill.jobs.matrices.sql import WITH_STORED_MATRICES

WITH_GRAPH = f"""{WITH_STORED_MATRICES},
    links AS (SELECT i, j, abs(v) AS weight FROM a WHERE v <> 0),
    nodes AS (SELECT i AS node FROM links UNION SELECT j FROM links),
    neighbours AS (SELECT i, j FROM links WHERE i <> j UNION SELECT j, i FROM links WHERE i <> j)"""

TRIANGLE_COUNTS = f"""{WITH_GRAPH}, closed AS (
        SELECT p.i AS node, count(*) AS n
        FROM neighbours p JOIN neighbours q ON q.i = p.j AND q.i < q.j
        JOIN neighbours r ON r.i = q.j AND r.j = p.i GROUP BY p.i
    )
    SELECT node, count(j) AS degree, coalesce(n, 0) AS triangles,
           if(degree < 2, 0, triangles / (degree * (degree - 1) / 2)) AS clustering
    FROM nodes LEFT JOIN closed USING (node) LEFT JOIN neighbours ON i = node GROUP BY node, n
"""

COMPONENTS = f"""{WITH_GRAPH}, reached(node, origin) AS (
        SELECT node, node FROM nodes ANTI JOIN neighbours ON i = node AND j < node
        UNION SELECT j, origin FROM reached JOIN neighbours ON i = node AND j > origin
    )
    SELECT node, min(origin) AS component,
           count(*) OVER (PARTITION BY min(origin)) AS component_size
    FROM reached GROUP BY node
"""

PAGERANK = f"""{WITH_GRAPH},
    shares AS (SELECT i, j, weight / sum(weight) OVER (PARTITION BY i) AS share FROM links),
    scores(step, node, score) AS (
        SELECT 0, node, 1 / count(*) OVER () FROM nodes
        UNION ALL
        SELECT step + 1, node, 0.15 / count(*) OVER () + 0.85 * (
            coalesce(inflow, 0) + sum(if(i IS NULL, score, 0)) OVER () / count(*) OVER ())
        FROM scores LEFT JOIN (SELECT DISTINCT i FROM links) ON i = node
        LEFT JOIN (SELECT j, sum(share * score) AS inflow
                   FROM scores JOIN shares ON i = node GROUP BY j) ON j = node
        WHERE step < 20
    )
    SELECT node, score FROM scores WHERE step = 20
"""

SHORTEST_PATHS_TO_HUB = f"""{WITH_GRAPH},
    hub AS (SELECT j FROM links GROUP BY j ORDER BY count(*) DESC, j LIMIT 1),
    routes(node, route) USING KEY (node) AS (
        SELECT j, [0, 0]::BIGINT[] FROM hub
        UNION ALL
        SELECT i, min([fresh.route[1] + weight, fresh.route[2] + 1]::BIGINT[]) AS offer
        FROM routes fresh JOIN links ON j = fresh.node
        LEFT JOIN recurring.routes known ON known.node = i
        GROUP BY i, known.route HAVING known.route IS NULL OR offer < known.route
    )
    SELECT node, route[1] AS distance, route[2]::INT AS hops
    FROM nodes LEFT JOIN routes USING (node)
"""

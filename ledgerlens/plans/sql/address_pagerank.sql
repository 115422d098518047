-- PageRank (damping 0.85) of every address over line-count-weighted transfer edges, ranks summing to 1.
WITH RECURSIVE
edges AS (
    SELECT NULLIF(p[6], '') AS src, NULLIF(p[7], '') AS dst, count(*)::DOUBLE AS w
    FROM (SELECT string_split(line, ',') AS p FROM tx_lines)
    WHERE len(p) = 15 AND p[1] <> 'hash' AND NULLIF(p[6], '') IS NOT NULL AND NULLIF(p[7], '') IS NOT NULL
    GROUP BY 1, 2
),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
out_weight AS (SELECT src, sum(w) AS out FROM edges GROUP BY src),
targets AS (
    SELECT e.src, e.dst AS node, e.w / o.out AS share FROM edges e JOIN out_weight o ON e.src = o.src
    UNION ALL
    SELECT node, node, 0.0 FROM nodes
),
info AS (
    SELECT n.node, o.src IS NULL AS dangling, (SELECT count(*) FROM nodes)::DOUBLE AS n FROM nodes n LEFT JOIN out_weight o ON o.src = n.node
),
ranks(it, node, rank) AS (
    SELECT 0, node, 1.0 / n FROM info
    UNION ALL
    SELECT p.it + 1, t.node, 0.15 / max(p.n) + 0.85 * (sum(p.rank * t.share) + max(p.mass) / max(p.n))
    FROM (
        SELECT r.it, r.node, r.rank, i.n, sum(CASE WHEN i.dangling THEN r.rank ELSE 0 END) OVER () AS mass
        FROM ranks r JOIN info i ON i.node = r.node
        WHERE r.it < 200
    ) p JOIN targets t ON t.src = p.node
    GROUP BY p.it, t.node
)
SELECT node AS address, rank FROM ranks WHERE it = 200

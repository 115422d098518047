-- Each address with the smallest address of its connected component and the component size.
WITH RECURSIVE
links AS (
    SELECT DISTINCT NULLIF(p[6], '') AS a, NULLIF(p[7], '') AS b
    FROM (SELECT string_split(line, ',') AS p FROM tx_lines)
    WHERE len(p) = 15 AND p[1] <> 'hash' AND NULLIF(p[6], '') IS NOT NULL AND NULLIF(p[7], '') IS NOT NULL
),
edges AS (SELECT a AS src, b AS dst FROM links UNION SELECT b, a FROM links),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
labels(node, label) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT e.dst AS node, min(c.label) AS label
    FROM labels c JOIN edges e ON e.src = c.node JOIN recurring.labels r ON r.node = e.dst
    GROUP BY e.dst, r.label
    HAVING min(c.label) < r.label
)
SELECT node AS address, label AS component, (count(*) OVER (PARTITION BY label))::BIGINT AS component_size
FROM labels

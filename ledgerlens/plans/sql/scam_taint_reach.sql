-- Addresses within three positive-value hops of a scam address, with the hop count.
WITH reports AS (
    SELECT r.*
    FROM (SELECT from_json(doc, '{"id":"BIGINT","name":"VARCHAR","url":"VARCHAR","coin":"VARCHAR","category":"VARCHAR","subcategory":"VARCHAR","description":"VARCHAR","addresses":["VARCHAR"],"reporter":"VARCHAR","ip":"VARCHAR","status":"VARCHAR"}') AS r FROM scam_json)
    WHERE r.id IS NOT NULL
),
pairs AS (
    SELECT DISTINCT id, category, NULLIF(lower(regexp_replace(a, '^\s+|\s+$', '', 'g')), '') AS address
    FROM reports, unnest(coalesce(addresses, []::VARCHAR[])) AS u(a)
    WHERE NULLIF(lower(regexp_replace(a, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
),
tx AS (
    SELECT src_file, line_no, p, p[1] AS hash, p[6] AS from_raw, p[7] AS to_raw,
           TRY_CAST(NULLIF(regexp_extract(p[8], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS value,
           TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS block_timestamp,
           CASE WHEN TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) BETWEEN 0 AND 253402300799 THEN TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) END AS ts
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM tx_lines)
    WHERE len(p) = 15
)
, edges AS (SELECT DISTINCT NULLIF(lower(regexp_replace(from_raw, '^\s+|\s+$', '', 'g')), '') AS src, NULLIF(lower(regexp_replace(to_raw, '^\s+|\s+$', '', 'g')), '') AS dst FROM tx
            WHERE value > 0 AND NULLIF(lower(regexp_replace(from_raw, '^\s+|\s+$', '', 'g')), '') IS NOT NULL AND NULLIF(lower(regexp_replace(to_raw, '^\s+|\s+$', '', 'g')), '') IS NOT NULL),
h0 AS (SELECT DISTINCT address FROM pairs),
h1 AS (SELECT DISTINCT dst AS address FROM edges WHERE src IN (SELECT address FROM h0)),
h2 AS (SELECT DISTINCT dst AS address FROM edges WHERE src IN (SELECT address FROM h1)),
h3 AS (SELECT DISTINCT dst AS address FROM edges WHERE src IN (SELECT address FROM h2)),
hops AS (SELECT address, 0 AS hop FROM h0 UNION ALL SELECT address, 1 FROM h1 UNION ALL SELECT address, 2 FROM h2 UNION ALL SELECT address, 3 FROM h3)
SELECT address, min(hop)::INTEGER AS hop FROM hops GROUP BY address

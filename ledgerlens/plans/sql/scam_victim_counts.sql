-- Per scam category: distinct senders of positive transfers to it and the Wei they sent.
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
, cats AS (SELECT DISTINCT category, address FROM pairs)
SELECT cats.category, count(DISTINCT NULLIF(lower(regexp_replace(tx.from_raw, '^\s+|\s+$', '', 'g')), ''))::BIGINT AS victims, sum(tx.value)::DECIMAL(38,0) AS total_wei
FROM tx JOIN cats ON NULLIF(lower(regexp_replace(tx.to_raw, '^\s+|\s+$', '', 'g')), '') = cats.address
WHERE tx.value > 0 GROUP BY 1

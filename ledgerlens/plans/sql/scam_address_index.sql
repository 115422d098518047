-- One row per listed scam address: reports and categories naming it, Wei received.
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
, idx AS (SELECT address, list_sort(list_distinct(list(id))) AS report_ids,
                 list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))) AS categories
          FROM pairs GROUP BY address),
recv AS (SELECT NULLIF(lower(regexp_replace(to_raw, '^\s+|\s+$', '', 'g')), '') AS address, count(*)::BIGINT AS n, sum(value)::DECIMAL(38,0) AS wei FROM tx WHERE value IS NOT NULL GROUP BY 1)
SELECT idx.address, idx.report_ids, coalesce(idx.categories, []::VARCHAR[]) AS categories, coalesce(recv.n, 0)::BIGINT AS transactions,
       coalesce(recv.wei, 0)::DECIMAL(38,0) AS received_wei
FROM idx LEFT JOIN recv ON recv.address = idx.address

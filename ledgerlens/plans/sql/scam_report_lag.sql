-- Days between a scam address's first received transfer and its first report.
WITH lines AS (
    SELECT src_file, line_no, NULLIF(p[1], '') AS hash, TRY_CAST(NULLIF(regexp_extract(p[4], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS block_number,
           TRY_CAST(NULLIF(regexp_extract(p[5], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS transaction_index,
           NULLIF(p[6], '') AS from_address, NULLIF(p[7], '') AS to_address,
           TRY_CAST(NULLIF(regexp_extract(p[8], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS value,
           TRY_CAST(NULLIF(regexp_extract(p[9], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS gas,
           TRY_CAST(NULLIF(regexp_extract(p[10], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS gas_price,
           TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS block_timestamp
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM tx_lines)
    WHERE len(p) = 15
),
pairs AS (
    SELECT DISTINCT r.id AS id, NULLIF(lower(regexp_replace(a, '^\s+|\s+$', '', 'g')), '') AS address
    FROM (SELECT from_json(doc, '{"id":"BIGINT","addresses":["VARCHAR"]}') AS r FROM scam_json) AS j(r),
         unnest(coalesce(r.addresses, []::VARCHAR[])) AS u(a)
    WHERE r.id IS NOT NULL AND NULLIF(lower(regexp_replace(a, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
),
filings AS (
    SELECT f.scam_id AS id, min(f.reported_at) AS reported_at
    FROM (SELECT from_json(doc, '{"scam_id":"BIGINT","reported_at":"BIGINT"}') AS f FROM scam_filing_json)
    WHERE f.reported_at BETWEEN 0 AND 253402300799 GROUP BY 1
),
reported AS (SELECT address, min(reported_at) AS reported_at FROM pairs LEFT JOIN filings USING (id) GROUP BY 1),
received AS (
    SELECT lower(regexp_replace(to_address, '^\s+|\s+$', '', 'g')) AS address, min(block_timestamp) AS first_received_at
    FROM lines WHERE value > 0 AND block_timestamp BETWEEN 0 AND 253402300799 GROUP BY 1
)
SELECT address, first_received_at, reported_at,
       (floor(reported_at / 86400) - floor(first_received_at / 86400))::INTEGER AS lag_days
FROM reported LEFT JOIN received USING (address)

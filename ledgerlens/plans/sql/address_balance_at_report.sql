-- Balance of every reported address when its first report was filed.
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
transactions AS (
    SELECT * FROM lines WHERE hash IS NOT NULL AND hash <> 'hash'
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY src_file, line_no) = 1
),
receipts AS (
    SELECT p[1] AS transaction_hash, TRY_CAST(NULLIF(regexp_extract(p[2], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS block_number,
           TRY_CAST(NULLIF(regexp_extract(p[3], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS gas_used,
           TRY_CAST(NULLIF(regexp_extract(p[4], '^\s*([01])\s*$', 1), '') AS INTEGER) AS status, src_file, line_no,
           count(*) OVER (PARTITION BY p[1]) AS versions
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM receipt_lines)
    WHERE len(p) = 4 AND p[1] NOT IN ('', 'transaction_hash')
    QUALIFY row_number() OVER (PARTITION BY p[1] ORDER BY src_file DESC, line_no DESC) = 1
),
paid AS (
    SELECT t.*, r.gas_used, r.status, TRY_CAST(r.gas_used::HUGEINT * t.gas_price::HUGEINT AS DECIMAL(38,0)) AS fee_wei
    FROM transactions t LEFT JOIN receipts r ON r.transaction_hash = t.hash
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
changes AS (
    SELECT lower(trim(from_address)) AS address, block_timestamp AS at, -(CASE WHEN status = 0 THEN 0 ELSE value END) - coalesce(fee_wei, 0) AS change
    FROM paid WHERE value IS NOT NULL AND block_timestamp BETWEEN 0 AND 253402300799
    UNION ALL
    SELECT lower(trim(to_address)), block_timestamp, CASE WHEN status = 0 THEN 0 ELSE value END
    FROM paid WHERE value IS NOT NULL AND block_timestamp BETWEEN 0 AND 253402300799
)
SELECT r.address, r.reported_at, CASE WHEN r.reported_at IS NOT NULL THEN coalesce(sum(c.change), 0) END::DECIMAL(38,0) AS balance_wei, max(c.at) AS last_active_at
FROM reported r LEFT JOIN changes c ON c.address = r.address AND c.at <= r.reported_at
GROUP BY 1, 2

-- Every transaction with its miner, recipient type, actual fee, outcome and scam reports.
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
blocks AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(p[1], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS number, NULLIF(p[10], '') AS miner,
           TRY_CAST(NULLIF(regexp_extract(p[17], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM block_lines)
    WHERE len(p) = 19 AND TRY_CAST(NULLIF(regexp_extract(p[1], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(NULLIF(regexp_extract(p[1], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) ORDER BY src_file, line_no) = 1
),
contracts AS (
    SELECT p[1] AS address, CASE regexp_replace(f[4], '^\s+|\s+$', '', 'g') WHEN 'true' THEN true WHEN 'false' THEN false END AS is_erc20
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p, regexp_extract_all(',' || line, ',("[^"]*"|[^,"]*)', 1) AS f
          FROM contract_lines)
    WHERE len(p) >= 5 AND p[1] <> 'address'
    QUALIFY row_number() OVER (PARTITION BY p[1] ORDER BY src_file DESC, line_no DESC) = 1
),
pairs AS (
    SELECT DISTINCT r.id AS id, NULLIF(lower(regexp_replace(a, '^\s+|\s+$', '', 'g')), '') AS address
    FROM (SELECT from_json(doc, '{"id":"BIGINT","addresses":["VARCHAR"]}') AS r FROM scam_json) AS j(r),
         unnest(coalesce(r.addresses, []::VARCHAR[])) AS u(a)
    WHERE r.id IS NOT NULL AND NULLIF(lower(regexp_replace(a, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
)
SELECT t.hash, t.block_number, t.block_timestamp, t.from_address, t.to_address, t.value, t.gas, t.gas_price, b.miner,
       CASE WHEN c.address IS NULL THEN 'Wallet' ELSE 'Contract' END AS recipient_type, c.is_erc20, t.gas_used, t.status, t.fee_wei,
       coalesce(s.ids, []::BIGINT[]) AS scam_ids
FROM paid t LEFT JOIN blocks b ON b.number = t.block_number LEFT JOIN contracts c ON c.address = t.to_address
LEFT JOIN (SELECT address, list(id ORDER BY id) AS ids FROM pairs GROUP BY 1) s ON s.address = lower(regexp_replace(t.to_address, '^\s+|\s+$', '', 'g'))

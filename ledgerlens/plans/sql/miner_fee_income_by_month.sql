-- Fees that each miner's blocks earned per UTC month.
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
)
SELECT strftime(epoch_ms(b.ts * 1000), '%Y-%m') AS month, b.miner, count(DISTINCT b.number)::BIGINT AS blocks, count(p.hash)::BIGINT AS transactions,
       (count(p.hash) - count(p.fee_wei))::BIGINT AS unknown_fees, coalesce(sum(p.fee_wei), 0)::DECIMAL(38,0) AS fees_wei
FROM blocks b LEFT JOIN paid p ON p.block_number = b.number WHERE b.ts BETWEEN 0 AND 253402300799 GROUP BY 1, 2

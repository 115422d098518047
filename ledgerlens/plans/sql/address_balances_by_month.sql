-- Monthly change and month-end balance of every active address.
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
sides AS (
    SELECT strftime(epoch_ms(block_timestamp * 1000), '%Y-%m') AS month, from_address AS address,
           -(CASE WHEN status = 0 THEN 0 ELSE value END) - coalesce(fee_wei, 0) AS change
    FROM paid WHERE value IS NOT NULL AND block_timestamp BETWEEN 0 AND 253402300799
    UNION ALL
    SELECT strftime(epoch_ms(block_timestamp * 1000), '%Y-%m'), to_address, CASE WHEN status = 0 THEN 0 ELSE value END
    FROM paid WHERE value IS NOT NULL AND block_timestamp BETWEEN 0 AND 253402300799
),
monthly AS (SELECT month, address, sum(change) AS change FROM sides WHERE address IS NOT NULL GROUP BY 1, 2)
SELECT month, address, change::DECIMAL(38,0) AS change_wei,
       (sum(change) OVER (PARTITION BY address ORDER BY month))::DECIMAL(38,0) AS balance_wei
FROM monthly

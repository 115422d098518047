-- Every transaction under its sender and under its recipient.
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
)
SELECT from_address AS address, hash, 'sent' AS direction, to_address AS counterparty, block_number, block_timestamp, value
FROM transactions WHERE from_address IS NOT NULL
UNION ALL
SELECT to_address, hash, 'received', from_address, block_number, block_timestamp, value FROM transactions WHERE to_address IS NOT NULL

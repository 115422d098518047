-- The transfer that first lifted each address's balance above zero.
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
moves AS (
    SELECT from_address AS address, -value AS change, * FROM transactions
    UNION ALL
    SELECT to_address, value, * FROM transactions
),
balances AS (
    SELECT *, sum(change) OVER (PARTITION BY address ORDER BY block_number, transaction_index, hash) AS balance
    FROM moves
    WHERE address IS NOT NULL AND value > 0 AND block_number IS NOT NULL AND transaction_index IS NOT NULL
      AND from_address IS DISTINCT FROM to_address
)
SELECT address, from_address AS funder, CASE WHEN block_timestamp BETWEEN 0 AND 253402300799 THEN block_timestamp END AS funded_at, hash
FROM balances WHERE balance > 0
QUALIFY row_number() OVER (PARTITION BY address ORDER BY block_number, transaction_index, hash) = 1

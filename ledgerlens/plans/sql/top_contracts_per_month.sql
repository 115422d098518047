-- The three contracts receiving the most Wei in each UTC month.
WITH tx AS (
    SELECT src_file, line_no, p, p[1] AS hash, NULLIF(p[6], '') AS from_address, NULLIF(p[7], '') AS to_address,
           p[7] AS to_raw, p[11] AS input,
           TRY_CAST(NULLIF(regexp_extract(p[4], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS block_number,
           TRY_CAST(NULLIF(regexp_extract(p[8], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS value,
           TRY_CAST(NULLIF(regexp_extract(p[9], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS gas,
           TRY_CAST(NULLIF(regexp_extract(p[10], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS gas_price,
           TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS block_timestamp,
           CASE WHEN TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) BETWEEN 0 AND 253402300799 THEN TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) END AS ts
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM tx_lines)
    WHERE len(p) = 15
),
contracts AS (
    SELECT DISTINCT p[1] AS address
    FROM (SELECT string_split(line, ',') AS p FROM contract_lines)
    WHERE len(p) >= 5 AND p[1] <> 'address'
)
, monthly AS (SELECT strftime(epoch_ms(ts * 1000), '%Y-%m') AS month, to_address AS address, sum(value)::DECIMAL(38,0) AS total_wei FROM tx
              WHERE ts IS NOT NULL AND value IS NOT NULL AND to_address IN (SELECT address FROM contracts) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_wei DESC, address) AS rank FROM monthly)
SELECT month, rank::INTEGER AS rank, address, total_wei FROM ranked WHERE rank <= 3

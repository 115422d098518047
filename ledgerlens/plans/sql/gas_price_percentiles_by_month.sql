-- Exact nearest-rank percentiles and extremes of gas price per UTC month.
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
)
, priced AS (SELECT strftime(epoch_ms(ts * 1000), '%Y-%m') AS month, gas_price, row_number() OVER (PARTITION BY strftime(epoch_ms(ts * 1000), '%Y-%m') ORDER BY gas_price) AS k,
                    count(*) OVER (PARTITION BY strftime(epoch_ms(ts * 1000), '%Y-%m')) AS n
             FROM tx WHERE ts IS NOT NULL AND gas_price IS NOT NULL)
SELECT month, max(n)::BIGINT AS transaction_count, min(gas_price) AS min_wei,
       min(gas_price) FILTER (WHERE k >= (n * 50 + 99) // 100) AS p50_wei,
       min(gas_price) FILTER (WHERE k >= (n * 90 + 99) // 100) AS p90_wei,
       min(gas_price) FILTER (WHERE k >= (n * 99 + 99) // 100) AS p99_wei,
       max(gas_price) AS max_wei
FROM priced GROUP BY month

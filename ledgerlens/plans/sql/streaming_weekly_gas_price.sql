-- Weekly mean gas price in whole Gwei with the line count per bucket.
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
, buckets AS (
    SELECT strftime(epoch_ms(ts * 1000), '%Y-%m W%W') AS month_week, count(*)::BIGINT AS n, sum(gas_price)::HUGEINT AS s
    FROM tx WHERE ts IS NOT NULL AND gas_price IS NOT NULL GROUP BY 1
),
parts AS (SELECT month_week, n, s, n::HUGEINT * 1000000000 AS d, abs(s) // (n::HUGEINT * 1000000000) AS q, abs(s) % (n::HUGEINT * 1000000000) AS r FROM buckets)
SELECT month_week, n AS transaction_count,
       (sign(s) * (q + CASE WHEN 2 * r > d OR (2 * r = d AND q % 2 = 1) THEN 1 ELSE 0 END))::BIGINT AS avg_gas_price_gwei
FROM parts

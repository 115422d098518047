-- Mean gas price in whole Gwei by UTC weekday (0 = Monday) and hour, rounded half to even exactly.
WITH tx AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(p[10], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS gas_price,
           CASE WHEN TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) BETWEEN 0 AND 253402300799 THEN TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) END AS ts
    FROM (SELECT string_split(line, ',') AS p FROM tx_lines) WHERE len(p) = 15
),
buckets AS (
    SELECT (isodow(epoch_ms(ts * 1000)) - 1)::INTEGER AS weekday, ((ts % 86400) // 3600)::INTEGER AS hour,
           count(*)::BIGINT AS n, sum(gas_price)::HUGEINT AS s
    FROM tx WHERE ts IS NOT NULL AND gas_price IS NOT NULL GROUP BY 1, 2
),
parts AS (SELECT *, n::HUGEINT * 1000000000 AS d, abs(s) // (n::HUGEINT * 1000000000) AS q, abs(s) % (n::HUGEINT * 1000000000) AS r FROM buckets)
SELECT weekday, hour, n AS transaction_count,
       (sign(s) * (q + CASE WHEN 2 * r > d OR (2 * r = d AND q % 2 = 1) THEN 1 ELSE 0 END))::BIGINT AS avg_gas_price_gwei
FROM parts

-- The first 200 weekly buckets in time order as one JSON array of [month_week, gwei] pairs.
SELECT coalesce('[' || string_agg('["' || month_week || '", ' || CAST(avg_gas_price_gwei AS VARCHAR) || ']', ', '
                                  ORDER BY month_week) || ']', '[]') AS json
FROM (
    SELECT * FROM (
        WITH pieces AS (
            SELECT string_split(line, ',') AS p FROM tx_lines
        ),
        tx AS (
            SELECT TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts,
                   TRY_CAST(NULLIF(regexp_extract(p[10], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS gas_price
            FROM pieces WHERE len(p) = 15
        ),
        buckets AS (
            SELECT strftime(epoch_ms(ts * 1000), '%Y-%m W%W') AS month_week,
                   sum(gas_price)::HUGEINT AS s, count(*)::HUGEINT * 1000000000 AS d
            FROM tx WHERE ts BETWEEN 0 AND 253402300799 AND gas_price IS NOT NULL
            GROUP BY 1
        ),
        parts AS (
            SELECT month_week, s, d, abs(s) // d AS q, abs(s) % d AS r FROM buckets
        )
        SELECT month_week,
               (sign(s) * (q + CASE WHEN 2 * r > d OR (2 * r = d AND q % 2 = 1) THEN 1 ELSE 0 END))::BIGINT
                   AS avg_gas_price_gwei
        FROM parts ORDER BY month_week
    ) ORDER BY month_week LIMIT 200
) report

-- Per UTC month: Wei to contracts, the part reaching the ten largest recipient contracts, and its share.
WITH tx AS (
    SELECT NULLIF(p[7], '') AS to_address, TRY_CAST(NULLIF(regexp_extract(p[8], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS value,
           CASE WHEN TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) BETWEEN 0 AND 253402300799 THEN TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) END AS ts
    FROM (SELECT string_split(line, ',') AS p FROM tx_lines) WHERE len(p) = 15
),
contracts AS (
    SELECT DISTINCT p[1] AS address
    FROM (SELECT string_split(line, ',') AS p FROM contract_lines)
    WHERE len(p) >= 5 AND p[1] <> 'address'
),
monthly AS (
    SELECT strftime(epoch_ms(ts * 1000), '%Y-%m') AS month, to_address AS address, sum(value)::DECIMAL(38,0) AS total_wei
    FROM tx WHERE ts IS NOT NULL AND value IS NOT NULL AND to_address IN (SELECT address FROM contracts) GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_wei DESC, address) AS k FROM monthly)
SELECT month, count(*)::BIGINT AS contracts, sum(total_wei)::DECIMAL(38,0) AS contract_value_wei,
       sum(total_wei) FILTER (WHERE k <= 10)::DECIMAL(38,0) AS top_value_wei,
       CASE WHEN sum(total_wei) <> 0 THEN (sum(total_wei) FILTER (WHERE k <= 10))::DOUBLE / sum(total_wei)::DOUBLE END AS top_share
FROM ranked GROUP BY month

-- Top ten contracts by Wei, their mean gas supplied and the mean over all lines sent to contracts.
WITH pieces AS (
    SELECT string_split(line, ',') AS p FROM tx_lines
),
tx AS (
    SELECT NULLIF(p[7], '') AS to_address,
           TRY_CAST(NULLIF(regexp_extract(p[8], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS value,
           TRY_CAST(NULLIF(regexp_extract(p[9], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS gas
    FROM pieces WHERE len(p) = 15
),
contracts AS (
    SELECT DISTINCT p[1] AS address
    FROM (SELECT string_split(line, ',') AS p FROM contract_lines)
    WHERE len(p) >= 5 AND p[1] <> 'address'
),
top AS (
    SELECT to_address AS address, sum(value)::DECIMAL(38,0) AS total_wei
    FROM tx WHERE value IS NOT NULL AND to_address IN (SELECT address FROM contracts)
    GROUP BY 1 ORDER BY total_wei DESC, address LIMIT 10
),
gas AS (
    SELECT to_address AS address, sum(gas)::DOUBLE AS g, count(*) AS n
    FROM tx WHERE gas IS NOT NULL AND to_address IN (SELECT address FROM contracts)
    GROUP BY 1
),
overall AS (
    SELECT sum(g) / sum(n) AS overall_avg_gas FROM gas
)
SELECT top.address, top.total_wei, gas.g / gas.n AS avg_gas, overall.overall_avg_gas,
       gas.g / gas.n > overall.overall_avg_gas AS above_average
FROM top LEFT JOIN gas ON top.address = gas.address CROSS JOIN overall
ORDER BY top.total_wei DESC, top.address

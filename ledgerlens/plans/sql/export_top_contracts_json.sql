-- The top contracts as one JSON array of [address, [total_wei, "contract"]] in rank order.
SELECT coalesce('[' || string_agg('["' || address || '", [' || CAST(total_wei AS VARCHAR) || ', "contract"]]', ', '
                                  ORDER BY total_wei DESC, address) || ']', '[]') AS json
FROM (
    WITH pieces AS (
        SELECT string_split(line, ',') AS p FROM tx_lines
    ),
    tx AS (
        SELECT NULLIF(p[7], '') AS to_address,
               TRY_CAST(NULLIF(regexp_extract(p[8], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS value
        FROM pieces WHERE len(p) = 15
    ),
    contracts AS (
        SELECT DISTINCT p[1] AS address
        FROM (SELECT string_split(line, ',') AS p FROM contract_lines)
        WHERE len(p) >= 5 AND p[1] <> 'address'
    ),
    totals AS (
        SELECT to_address AS address, sum(value)::DECIMAL(38,0) AS total_wei
        FROM tx WHERE value IS NOT NULL AND to_address IN (SELECT address FROM contracts)
        GROUP BY 1
    )
    SELECT address, total_wei, (total_wei::HUGEINT // 1000000000000000000)::BIGINT AS total_ether
    FROM totals ORDER BY total_wei DESC, address LIMIT 10
) report

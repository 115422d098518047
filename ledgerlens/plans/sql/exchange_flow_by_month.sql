-- Monthly Wei into and out of the sixty wallets with the most counterparties.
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
contracts AS (
    SELECT p[1] AS address, CASE regexp_replace(f[4], '^\s+|\s+$', '', 'g') WHEN 'true' THEN true WHEN 'false' THEN false END AS is_erc20
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p, regexp_extract_all(',' || line, ',("[^"]*"|[^,"]*)', 1) AS f
          FROM contract_lines)
    WHERE len(p) >= 5 AND p[1] <> 'address'
    QUALIFY row_number() OVER (PARTITION BY p[1] ORDER BY src_file DESC, line_no DESC) = 1
),
sides AS (
    SELECT strftime(epoch_ms(block_timestamp * 1000), '%Y-%m') AS month, from_address AS address, to_address AS other, 0 AS inflow, value AS outflow
    FROM lines WHERE value IS NOT NULL AND block_timestamp BETWEEN 0 AND 253402300799
    UNION ALL
    SELECT strftime(epoch_ms(block_timestamp * 1000), '%Y-%m'), to_address, from_address, value, 0
    FROM lines WHERE value IS NOT NULL AND block_timestamp BETWEEN 0 AND 253402300799
),
busiest AS (
    SELECT address, count(DISTINCT CASE WHEN other <> address THEN other END) AS counterparties
    FROM sides WHERE address IS NOT NULL AND address NOT IN (SELECT address FROM contracts)
    GROUP BY 1 ORDER BY counterparties DESC, address LIMIT 60
)
SELECT month, address, counterparties::BIGINT AS counterparties, sum(inflow)::DECIMAL(38,0) AS inflow_wei, sum(outflow)::DECIMAL(38,0) AS outflow_wei
FROM sides JOIN busiest USING (address) GROUP BY 1, 2, 3

-- One row per address with activity span, counts and exact Wei both ways.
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
, roles AS (
    SELECT to_address AS address, ts, value, 0 AS sent, 1 AS received FROM tx WHERE ts IS NOT NULL AND value IS NOT NULL AND to_address IS NOT NULL
    UNION ALL
    SELECT from_address, ts, value, 1, 0 FROM tx WHERE ts IS NOT NULL AND value IS NOT NULL AND from_address IS NOT NULL
)
SELECT address, min(ts) AS first_seen, max(ts) AS last_seen, sum(sent)::BIGINT AS sent_count,
       coalesce(sum(value) FILTER (WHERE sent = 1), 0)::DECIMAL(38,0) AS sent_wei, sum(received)::BIGINT AS received_count,
       coalesce(sum(value) FILTER (WHERE received = 1), 0)::DECIMAL(38,0) AS received_wei,
       address IN (SELECT address FROM contracts) AS is_contract
FROM roles GROUP BY address

-- The ten addresses with the largest received-minus-sent Wei.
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
, flows AS (
    SELECT to_address AS address, value AS received, 0::DECIMAL(38,0) AS sent FROM tx WHERE value IS NOT NULL AND to_address IS NOT NULL
    UNION ALL
    SELECT from_address, 0::DECIMAL(38,0), value FROM tx WHERE value IS NOT NULL AND from_address IS NOT NULL
)
SELECT address, sum(received)::DECIMAL(38,0) AS received_wei, sum(sent)::DECIMAL(38,0) AS sent_wei,
       (sum(received) - sum(sent))::DECIMAL(38,0) AS net_wei
FROM flows GROUP BY 1 ORDER BY net_wei DESC, address LIMIT 10

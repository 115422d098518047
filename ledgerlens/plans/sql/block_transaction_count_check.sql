-- Declared transaction count of each block against distinct hashes held for it.
WITH blocks AS (
    SELECT src_file, line_no, p, p[10] AS miner,
           TRY_CAST(NULLIF(regexp_extract(p[1], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS number,
           TRY_CAST(NULLIF(regexp_extract(p[13], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS size,
           TRY_CAST(NULLIF(regexp_extract(p[15], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS gas_limit,
           TRY_CAST(NULLIF(regexp_extract(p[16], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS gas_used,
           CASE WHEN TRY_CAST(NULLIF(regexp_extract(p[17], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) BETWEEN 0 AND 253402300799 THEN TRY_CAST(NULLIF(regexp_extract(p[17], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) END AS ts,
           TRY_CAST(NULLIF(regexp_extract(p[18], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS transaction_count
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM block_lines)
    WHERE len(p) = 19
),
tx AS (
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
, declared AS (SELECT number, arg_min(transaction_count, (src_file, line_no)) AS declared_count FROM blocks WHERE number IS NOT NULL GROUP BY 1),
found AS (SELECT block_number AS number, count(DISTINCT hash)::BIGINT AS found FROM tx WHERE block_number IS NOT NULL GROUP BY 1)
SELECT d.number, d.declared_count, coalesce(f.found, 0)::BIGINT AS found_count, d.declared_count = coalesce(f.found, 0) AS matches
FROM declared d LEFT JOIN found f ON d.number = f.number

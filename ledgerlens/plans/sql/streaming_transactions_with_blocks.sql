-- Every typed transaction line with its block, once both exports have arrived.
WITH tx AS (
    SELECT src_file, line_no, NULLIF(p[1], '') AS hash, NULLIF(p[3], '') AS block_hash,
           TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS block_timestamp
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM tx_lines) WHERE len(p) = 15 AND p[1] <> 'hash'
),
blocks AS (
    SELECT NULLIF(p[2], '') AS hash, NULLIF(p[10], '') AS miner,
           TRY_CAST(NULLIF(regexp_extract(p[13], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS size,
           TRY_CAST(NULLIF(regexp_extract(p[16], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS gas_used
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM block_lines) WHERE len(p) = 19 AND p[1] <> 'number'
    QUALIFY row_number() OVER (PARTITION BY p[2] ORDER BY src_file, line_no) = 1
)
SELECT src_file, line_no, tx.hash, block_hash, block_timestamp, miner, size AS block_size, gas_used AS block_gas_used
FROM tx LEFT JOIN blocks ON blocks.hash = block_hash

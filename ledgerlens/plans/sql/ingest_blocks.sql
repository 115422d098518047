-- Every non-header 19-piece block line with typed fields.
SELECT src_file, line_no,
       TRY_CAST(NULLIF(regexp_extract(p[1], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS number,
       NULLIF(p[2], '') AS hash,
       NULLIF(p[3], '') AS parent_hash,
       NULLIF(p[4], '') AS nonce,
       NULLIF(p[5], '') AS sha3_uncles,
       NULLIF(p[6], '') AS logs_bloom,
       NULLIF(p[7], '') AS transactions_root,
       NULLIF(p[8], '') AS state_root,
       NULLIF(p[9], '') AS receipts_root,
       NULLIF(p[10], '') AS miner,
       TRY_CAST(NULLIF(regexp_extract(p[11], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS difficulty,
       TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS total_difficulty,
       TRY_CAST(NULLIF(regexp_extract(p[13], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS size,
       NULLIF(p[14], '') AS extra_data,
       TRY_CAST(NULLIF(regexp_extract(p[15], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS gas_limit,
       TRY_CAST(NULLIF(regexp_extract(p[16], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS gas_used,
       TRY_CAST(NULLIF(regexp_extract(p[17], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS timestamp,
       TRY_CAST(NULLIF(regexp_extract(p[18], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS transaction_count,
       TRY_CAST(NULLIF(regexp_extract(p[19], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS base_fee_per_gas
FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM block_lines)
WHERE len(p) = 19 AND p[1] <> 'number'

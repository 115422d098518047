-- Per UTC month: Wei to ERC20 contracts, to other contracts, and the token share.
WITH parsed AS (
    SELECT src_file, line_no, p[1] AS address,
           NULLIF(regexp_replace(f[2], '^"(.*)"$', '\1'), '') AS bytecode,
           CASE WHEN NULLIF(regexp_replace(f[3], '^"(.*)"$', '\1'), '') IS NULL THEN []::VARCHAR[] ELSE string_split(NULLIF(regexp_replace(f[3], '^"(.*)"$', '\1'), ''), ',') END AS function_sighashes,
           CASE regexp_replace(f[4], '^\s+|\s+$', '', 'g') WHEN 'true' THEN true WHEN 'false' THEN false END AS is_erc20,
           TRY_CAST(NULLIF(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS block_number
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p, regexp_extract_all(',' || line, ',("[^"]*"|[^,"]*)', 1) AS f
          FROM contract_lines)
    WHERE len(p) >= 5 AND p[1] <> 'address'
),
current AS (
    SELECT address, arg_max(bytecode, (src_file, line_no)) AS bytecode, arg_max(function_sighashes, (src_file, line_no)) AS function_sighashes,
           arg_max(is_erc20, (src_file, line_no)) AS is_erc20, arg_max(block_number, (src_file, line_no)) AS block_number,
           arg_max(src_file, (src_file, line_no)) AS src_file, arg_max(line_no, (src_file, line_no)) AS line_no, count(*)::BIGINT AS versions
    FROM parsed GROUP BY address
),
tx AS (
    SELECT p[7] AS to_raw, TRY_CAST(NULLIF(regexp_extract(p[8], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) AS value,
           CASE WHEN TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) BETWEEN 0 AND 253402300799 THEN TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) END AS ts
    FROM (SELECT string_split(line, ',') AS p FROM tx_lines) WHERE len(p) = 15
)
, sums AS (
    SELECT strftime(epoch_ms(tx.ts * 1000), '%Y-%m') AS month,
           coalesce(sum(tx.value) FILTER (WHERE c.is_erc20), 0)::DECIMAL(38,0) AS erc20_value_wei,
           coalesce(sum(tx.value) FILTER (WHERE c.is_erc20 IS NOT TRUE), 0)::DECIMAL(38,0) AS other_value_wei
    FROM tx JOIN current c ON tx.to_raw = c.address WHERE tx.ts IS NOT NULL AND tx.value IS NOT NULL GROUP BY 1
)
SELECT month, erc20_value_wei, other_value_wei,
       CASE WHEN erc20_value_wei + other_value_wei <> 0 THEN erc20_value_wei::DOUBLE / (erc20_value_wei + other_value_wei)::DOUBLE END AS erc20_share
FROM sums

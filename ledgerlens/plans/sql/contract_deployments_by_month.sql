-- Contracts deployed per UTC month of their block, and how many are ERC20.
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
blocks AS (
    SELECT number, arg_min(ts, (src_file, line_no)) AS ts FROM (
        SELECT src_file, line_no, TRY_CAST(NULLIF(regexp_extract(p[1], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS number,
               CASE WHEN TRY_CAST(NULLIF(regexp_extract(p[17], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) BETWEEN 0 AND 253402300799 THEN TRY_CAST(NULLIF(regexp_extract(p[17], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) END AS ts
        FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM block_lines) WHERE len(p) = 19)
    WHERE number IS NOT NULL AND ts IS NOT NULL GROUP BY number
)
SELECT strftime(epoch_ms(b.ts * 1000), '%Y-%m') AS month, count(*)::BIGINT AS deployed, count(*) FILTER (WHERE c.is_erc20)::BIGINT AS erc20
FROM current c JOIN blocks b ON c.block_number = b.number GROUP BY 1

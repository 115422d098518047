-- Per listed selector: contracts exposing it and how many are ERC20.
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
)
, pairs AS (SELECT DISTINCT address, is_erc20, regexp_replace(s, '^\s+|\s+$', '', 'g') AS selector
            FROM current, unnest(function_sighashes) AS u(s) WHERE regexp_replace(s, '^\s+|\s+$', '', 'g') <> '')
SELECT selector, count(*)::BIGINT AS contract_count, count(*) FILTER (WHERE is_erc20)::BIGINT AS erc20_count FROM pairs GROUP BY selector

-- Every usable contract line with its CSV fields typed.
WITH parsed AS (
    SELECT src_file, line_no, p[1] AS address,
           NULLIF(regexp_replace(f[2], '^"(.*)"$', '\1'), '') AS bytecode,
           CASE WHEN NULLIF(regexp_replace(f[3], '^"(.*)"$', '\1'), '') IS NULL THEN []::VARCHAR[] ELSE string_split(NULLIF(regexp_replace(f[3], '^"(.*)"$', '\1'), ''), ',') END AS function_sighashes,
           CASE regexp_replace(f[4], '^\s+|\s+$', '', 'g') WHEN 'true' THEN true WHEN 'false' THEN false END AS is_erc20,
           TRY_CAST(NULLIF(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS block_number
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p, regexp_extract_all(',' || line, ',("[^"]*"|[^,"]*)', 1) AS f
          FROM contract_lines)
    WHERE len(p) >= 5 AND p[1] <> 'address'
)
SELECT src_file, line_no, address, bytecode, function_sighashes, is_erc20, block_number FROM parsed

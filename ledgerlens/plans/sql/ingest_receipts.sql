-- The latest receipt of every transaction hash.
WITH receipts AS (
    SELECT p[1] AS transaction_hash, TRY_CAST(NULLIF(regexp_extract(p[2], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS block_number,
           TRY_CAST(NULLIF(regexp_extract(p[3], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS gas_used,
           TRY_CAST(NULLIF(regexp_extract(p[4], '^\s*([01])\s*$', 1), '') AS INTEGER) AS status, src_file, line_no,
           count(*) OVER (PARTITION BY p[1]) AS versions
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM receipt_lines)
    WHERE len(p) = 4 AND p[1] NOT IN ('', 'transaction_hash')
    QUALIFY row_number() OVER (PARTITION BY p[1] ORDER BY src_file DESC, line_no DESC) = 1
)
SELECT transaction_hash, block_number, gas_used, status, src_file, line_no, versions FROM receipts

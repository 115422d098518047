-- One row per 64-digit argument of each call's data.
WITH parsed AS (
    SELECT src_file, line_no, NULLIF(p[1], '') AS hash, NULLIF(p[7], '') AS to_address, p[11] AS input
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM tx_lines) WHERE len(p) = 15 AND p[1] <> 'hash'
),
firsts AS (SELECT * FROM parsed WHERE hash IS NOT NULL QUALIFY row_number() OVER (PARTITION BY hash ORDER BY src_file, line_no) = 1),
calls AS (
    SELECT hash, to_address, lower(input) AS input FROM firsts
    WHERE to_address IS NOT NULL AND length(input) >= 74 AND regexp_full_match(input, '0x[0-9a-fA-F]+')
),
arguments AS (
    SELECT hash, position::INTEGER AS position, to_address, input[1:10] AS selector, substr(input, 64 * position::INTEGER - 53, 64) AS argument
    FROM (SELECT *, unnest(range(1, (length(input) - 10) // 64 + 1)) AS position FROM calls)
),
numbers AS (
    SELECT *, CASE WHEN argument[1:32] = repeat('0', 32)
                   THEN ('0x' || argument[33:48])::UBIGINT::UHUGEINT * 18446744073709551616::UHUGEINT + ('0x' || argument[49:64])::UBIGINT::UHUGEINT END AS n
    FROM arguments
)
SELECT hash, position, to_address, selector, argument,
       CASE WHEN n < 100000000000000000000000000000000000000::UHUGEINT THEN n::VARCHAR::DECIMAL(38,0) END AS as_number,
       CASE WHEN argument[1:24] = repeat('0', 24) THEN '0x' || argument[25:64] END AS as_address
FROM numbers

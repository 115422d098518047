-- Per transaction file: lines per class and accepted lines repeating an earlier hash.
WITH pieces AS (SELECT src_file, line_no, string_split(line, ',') AS p FROM tx_lines),
classed AS (
    SELECT src_file, line_no, p[1] AS first,
           CASE WHEN p[1] = 'hash' THEN 'header' WHEN len(p) <> 15 THEN 'wrong_width'
                WHEN coalesce(TRY_CAST(NULLIF(regexp_extract(p[12], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) BETWEEN 0 AND 253402300799, false) = false OR TRY_CAST(NULLIF(regexp_extract(p[8], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) IS NULL
                     OR TRY_CAST(NULLIF(regexp_extract(p[9], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL OR TRY_CAST(NULLIF(regexp_extract(p[10], '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(38,0)) IS NULL THEN 'bad_fields'
                ELSE 'accepted' END AS cls
    FROM pieces
),
ordered AS (
    SELECT src_file, line_no, cls,
           CASE WHEN cls = 'accepted' THEN row_number() OVER (PARTITION BY first, cls = 'accepted' ORDER BY src_file, line_no) END AS k
    FROM classed
)
SELECT src_file, count(*)::BIGINT AS lines, count(*) FILTER (WHERE cls = 'header')::BIGINT AS headers,
       count(*) FILTER (WHERE cls = 'wrong_width')::BIGINT AS wrong_width, count(*) FILTER (WHERE cls = 'bad_fields')::BIGINT AS bad_fields,
       count(*) FILTER (WHERE cls = 'accepted')::BIGINT AS accepted, count(*) FILTER (WHERE k > 1)::BIGINT AS repeated
FROM ordered GROUP BY src_file

-- Contract headers and lines with fewer than five pieces.
WITH pieces AS (SELECT src_file, line_no, line, string_split(line, ',') AS p FROM contract_lines)
SELECT src_file, line_no, CASE WHEN p[1] = 'address' THEN 'header' WHEN len(p) < 5 THEN 'width' END AS reason, line
FROM pieces WHERE reason IS NOT NULL

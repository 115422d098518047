-- Groups of reports sharing a site and a set of addresses.
WITH reports AS (
    SELECT r.*
    FROM (SELECT from_json(doc, '{"id":"BIGINT","name":"VARCHAR","url":"VARCHAR","coin":"VARCHAR","category":"VARCHAR","subcategory":"VARCHAR","description":"VARCHAR","addresses":["VARCHAR"],"reporter":"VARCHAR","ip":"VARCHAR","status":"VARCHAR"}') AS r FROM scam_json)
    WHERE r.id IS NOT NULL
)
, signed AS (
    SELECT id, lower(regexp_replace(url, '^\s+|\s+$', '', 'g')) AS url_key,
           list_sort(list_distinct(list_filter(list_transform(coalesce(addresses, []::VARCHAR[]), lambda a: NULLIF(lower(regexp_replace(a, '^\s+|\s+$', '', 'g')), '')), lambda a: a IS NOT NULL))) AS address_set
    FROM reports
)
SELECT min(id) AS first_id, list_sort(list(id)) AS ids, count(*)::BIGINT AS report_count, url_key, len(address_set)::INTEGER AS address_count
FROM signed GROUP BY url_key, address_set HAVING count(*) >= 2

-- Reports and distinct listed addresses per uniformly spelled status.
WITH reports AS (
    SELECT r.*
    FROM (SELECT from_json(doc, '{"id":"BIGINT","name":"VARCHAR","url":"VARCHAR","coin":"VARCHAR","category":"VARCHAR","subcategory":"VARCHAR","description":"VARCHAR","addresses":["VARCHAR"],"reporter":"VARCHAR","ip":"VARCHAR","status":"VARCHAR"}') AS r FROM scam_json)
    WHERE r.id IS NOT NULL
)
, keyed AS (SELECT id, addresses, coalesce(NULLIF(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')), ''), 'unknown') AS status_key FROM reports),
addr AS (SELECT DISTINCT status_key, NULLIF(lower(regexp_replace(a, '^\s+|\s+$', '', 'g')), '') AS address FROM keyed, unnest(coalesce(addresses, []::VARCHAR[])) AS u(a) WHERE NULLIF(lower(regexp_replace(a, '^\s+|\s+$', '', 'g')), '') IS NOT NULL)
SELECT k.status_key, count(DISTINCT k.id)::BIGINT AS reports,
       (SELECT count(*) FROM addr WHERE addr.status_key = k.status_key)::BIGINT AS distinct_addresses
FROM keyed k GROUP BY k.status_key

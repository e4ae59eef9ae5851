-- Outcome of each distinct delete request: deleted only when the requester owns the row.
SELECT r.user_id, r.id, CASE WHEN l.id IS NOT NULL THEN 'deleted' ELSE 'not_found' END AS outcome
FROM (SELECT DISTINCT user_id, id FROM delete_requests) r
LEFT JOIN ledger l ON l.id = r.id AND l.user_id = r.user_id

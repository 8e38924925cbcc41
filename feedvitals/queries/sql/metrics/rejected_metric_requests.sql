SELECT DISTINCT request_id, role, word AS term,
    CASE WHEN word IS NULL THEN 'missing_term' WHEN stands_for IS NULL THEN 'unknown_term' ELSE 'wrong_role' END
        AS reason
FROM (${request_terms})
WHERE NOT usable

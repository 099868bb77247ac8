-- The folders of the relation `incoming`, matched by title against the relation `published`.
SELECT * EXCLUDE (only_id), CASE WHEN outcome = 'update' THEN only_id END AS matched_id
FROM (
    SELECT *, CASE WHEN error IS NOT NULL THEN 'invalid'
                   WHEN claims > 1 OR matches > 1 THEN 'conflict'
                   WHEN matches = 1 THEN 'update'
                   ELSE 'create' END AS outcome
    FROM (
        SELECT *,
               (SELECT count(*) FROM incoming o WHERE o.title = i.title AND o.error IS NULL) AS claims,
               (SELECT count(*) FROM published p WHERE p.title = i.title) AS matches,
               (SELECT min(id) FROM published p WHERE p.title = i.title) AS only_id
        FROM incoming i
    )
)

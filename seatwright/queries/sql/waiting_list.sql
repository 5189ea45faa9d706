-- The applicants who are turned down, and why.
-- uses: queues, amply_funded_plan, admission_options, select_unconstrained
WITH limits AS (
    SELECT escola_id, serie_id, max(admitted) AS room FROM admission_options GROUP BY ALL
)
SELECT id, escola_id, serie_id, data_inscricao, queue_place, queue_place - p.admitted AS waiting_place,
       CASE WHEN queue_place > room THEN 'no_room'
            WHEN queue_place > u.admitted THEN 'class_too_empty' ELSE 'budget' END AS reason
FROM queues JOIN amply_funded_plan p USING (escola_id, serie_id) JOIN limits USING (escola_id, serie_id)
JOIN select_unconstrained u USING (escola_id, serie_id)
WHERE queue_place > p.admitted

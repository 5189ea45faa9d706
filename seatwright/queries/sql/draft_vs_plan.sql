-- Students seated by only one of the draft and the plan.
-- uses: students, queues, amply_funded_plan, audit_seat_eligibility
WITH compared AS (
    SELECT cod, s.escola_id, s.serie_id, coalesce(queue_place, 0) <= admitted AS in_plan,
           cod IN (SELECT concat(kind, '_', id) FROM audit_seat_eligibility WHERE verdict = 'ok') AS in_draft
    FROM students s JOIN amply_funded_plan USING (escola_id, serie_id) LEFT JOIN queues USING (cod)
)
SELECT cod, escola_id, serie_id, CASE WHEN in_plan THEN 'gains_seat' ELSE 'loses_seat' END AS change
FROM compared WHERE in_plan <> in_draft

-- Everyone on either roster, and whether the plan seats them.
-- uses: enrolled_roster, queues, amply_funded_plan
SELECT 'base_matriculados' AS view_name, cod, id, cpf, escola_id, serie_id, enrolled IS NOT NULL AS seated
FROM enrolled_roster LEFT JOIN amply_funded_plan USING (escola_id, serie_id)
UNION ALL
SELECT 'base_formulario', cod, id, cpf, escola_id, serie_id, coalesce(queue_place <= admitted, false)
FROM queues LEFT JOIN amply_funded_plan USING (escola_id, serie_id)

-- Classes and teachers that each school adds or drops.
-- uses: amply_funded_plan, feasibility, settings
WITH today AS (
    SELECT escola_id, serie_id, count(*) AS classes FROM turma WHERE escola_id IS NOT NULL GROUP BY ALL
), grades AS (
    SELECT escola_id, coalesce(t.classes, 0) AS had, coalesce(p.classes, 0) AS gets
    FROM today t FULL JOIN amply_funded_plan p USING (escola_id, serie_id)
)
SELECT escola_id, sum(had)::BIGINT AS current_classes, sum(gets)::BIGINT AS planned_classes,
       sum(greatest(gets - had, 0))::BIGINT AS classes_added, sum(greatest(had - gets, 0))::BIGINT AS classes_dropped,
       planned_classes * acd AS teachers_acd, planned_classes * pedagogico AS teachers_pedagogico,
       (planned_classes - current_classes) * (acd + pedagogico) AS teacher_change
FROM grades, settings WHERE NOT EXISTS (FROM feasibility WHERE NOT plan_feasible)
GROUP BY escola_id, acd, pedagogico

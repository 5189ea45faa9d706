-- The range of candidate classes open to each student.
-- uses: students, candidate_classes
WITH ranges AS (
    SELECT escola_id, serie_id, count(*) AS n, min(turma_id) AS first_turma_id, max(turma_id) AS last_turma_id
    FROM candidate_classes GROUP BY ALL
)
SELECT cod, escola_id, serie_id, coalesce(n, 0) AS classes, first_turma_id, last_turma_id
FROM students LEFT JOIN ranges USING (escola_id, serie_id)

-- Why each enrolment record is off the roster.
-- uses: enrolled_roster, promote_enrolled
WITH judged AS (
    SELECT id, min(id) FILTER (continua = 1) OVER (PARTITION BY cpf) AS first_id,
           CASE WHEN continua IS DISTINCT FROM 1 THEN 'not_continuing'
                WHEN id > first_id THEN 'duplicate'
                WHEN t.turma_id IS NULL THEN 'unknown_class'
                WHEN p.serie_id IS NULL THEN 'no_grade'
                WHEN ativa IS DISTINCT FROM 1 THEN 'grade_not_offered'
                ELSE 'no_school' END AS reason
    FROM aluno a JOIN promote_enrolled p USING (id)
    LEFT JOIN turma t ON t.turma_id = a.turma_id LEFT JOIN serie s ON s.serie_id = p.serie_id
)
SELECT id, reason, CASE WHEN reason = 'duplicate' THEN first_id END AS kept_id
FROM judged ANTI JOIN enrolled_roster USING (id)

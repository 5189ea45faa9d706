-- Why each form is off the roster.
-- uses: applicant_roster, promote_applicants
WITH judged AS (
    SELECT id, min(id) OVER (PARTITION BY cpf) AS first_id,
           CASE WHEN id > first_id THEN 'duplicate'
                WHEN f.serie_id IS NULL OR f.ano_referencia IS NULL THEN 'no_grade'
                WHEN ativa IS DISTINCT FROM 1 THEN 'grade_not_offered'
                WHEN f.escola_id IS NULL THEN 'no_school'
                ELSE 'bad_date' END AS reason
    FROM formulario_inscricao f JOIN promote_applicants p USING (id) LEFT JOIN serie s ON s.serie_id = p.serie_id
)
SELECT id, reason, CASE WHEN reason = 'duplicate' THEN first_id END AS kept_id
FROM judged ANTI JOIN applicant_roster USING (id)

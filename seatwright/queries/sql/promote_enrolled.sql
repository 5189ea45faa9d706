-- The target grade of every enrolment record.
-- uses: settings
SELECT id, turma_id, escola_id, t.serie_id AS current_grade,
       t.serie_id + (1 - reprova::BIGINT) * (1 - same_year) AS serie_id
FROM aluno LEFT JOIN turma t USING (turma_id), settings

-- The continuing students in their target grade.
-- uses: dedup_enrolled, promote_enrolled
SELECT concat('matriculado_', id) AS cod, id, nome, cpf, p.turma_id AS cluster, escola_id, serie_id,
       a.* EXCLUDE (id, nome, cpf, turma_id, reprova, continua)
FROM aluno a JOIN promote_enrolled p USING (id) SEMI JOIN dedup_enrolled USING (id)
WHERE escola_id IS NOT NULL AND serie_id IN (SELECT serie_id FROM serie WHERE ativa = 1)

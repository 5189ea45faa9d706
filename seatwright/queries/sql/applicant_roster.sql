-- The applicants in their target grade, with their sign-up rank and weight.
-- uses: dedup_applicants, promote_applicants, parse_signup_time
SELECT concat('formulario_', id) AS cod, id, nome, cpf, p.escola_id, p.serie_id, signed_up AS data_inscricao,
       f.* EXCLUDE (id, nome, cpf, escola_id, serie_id, ano_referencia, data_inscricao), NULL::INT AS status_id,
       dense_rank() OVER (ORDER BY signed_up DESC) AS signup_rank, signup_rank / count(*) OVER () AS peso_inscricao
FROM formulario_inscricao f JOIN promote_applicants p USING (id) JOIN parse_signup_time USING (id)
SEMI JOIN dedup_applicants USING (id)
WHERE status = 'ok' AND p.escola_id IS NOT NULL AND p.serie_id IN (SELECT serie_id FROM serie WHERE ativa = 1)

-- Draft seats per applicant.
-- uses: applicant_roster
SELECT id, escola_id, serie_id, count(DISTINCT turma_id) AS seats, seats <= 1 AS ok
FROM applicant_roster LEFT JOIN rascunho_formulario USING (id) GROUP BY id, escola_id, serie_id

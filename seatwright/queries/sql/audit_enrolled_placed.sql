-- Draft seats per continuing student.
-- uses: enrolled_roster
SELECT id, escola_id, serie_id, count(DISTINCT turma_id) AS seats, seats = 1 AS ok
FROM enrolled_roster LEFT JOIN rascunho_aluno USING (id) GROUP BY id, escola_id, serie_id

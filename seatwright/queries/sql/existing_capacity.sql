-- Each existing class with its enrolment.
-- uses: settings
SELECT turma_id, escola_id, serie_id, class_size AS capacidade, count(id) AS records,
       count(*) FILTER (continua = 1) AS staying, count(*) FILTER (continua = 1 AND reprova = 1) AS repeating,
       class_size - count(id) AS free_seats
FROM turma LEFT JOIN aluno USING (turma_id), settings
GROUP BY turma_id, escola_id, serie_id, class_size

-- Each continuing person's first record.
-- uses: continuing_students
SELECT cpf, id, turma_id, reprova, count(*) OVER (PARTITION BY cpf) AS records
FROM continuing_students QUALIFY id = min(id) OVER (PARTITION BY cpf)

-- Each person's first form.
SELECT cpf, id, escola_id, serie_id, ano_referencia, count(*) OVER (PARTITION BY cpf) AS records
FROM formulario_inscricao QUALIFY id = min(id) OVER (PARTITION BY cpf)

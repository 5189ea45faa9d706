-- Rows that point nowhere, per link between tables.
WITH pointers (table_name, column_name, value, found) AS (
    SELECT 'aluno', 'turma_id', turma_id, turma_id IN (SELECT turma_id FROM turma) FROM aluno
    UNION ALL SELECT 'turma', 'escola_id', escola_id, escola_id IN (SELECT escola_id FROM escola) FROM turma
    UNION ALL SELECT 'turma', 'serie_id', serie_id, serie_id IN (SELECT serie_id FROM serie) FROM turma
    UNION ALL SELECT 'formulario_inscricao', 'escola_id', escola_id, escola_id IN (SELECT escola_id FROM escola)
        FROM formulario_inscricao
    UNION ALL SELECT 'formulario_inscricao', 'serie_id', serie_id, serie_id IN (SELECT serie_id FROM serie)
        FROM formulario_inscricao
    UNION ALL SELECT 'escola', 'regiao_id', regiao_id, regiao_id IN (SELECT regiao_id FROM regiao) FROM escola
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
       count(value) FILTER (NOT found) AS orphan_rows, count(DISTINCT value) FILTER (NOT found) AS orphan_values
FROM pointers GROUP BY ALL

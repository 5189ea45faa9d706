-- Every class that a plan may open.
-- uses: class_sizing, settings
WITH rooms AS (
    SELECT escola_id, serie_id, turma_id AS existing_id, unnest(generate_series(1, salas)) AS room
    FROM class_sizing LEFT JOIN turma USING (escola_id, serie_id)
), region_names AS (
    SELECT escola_id, nome AS region FROM escola JOIN regiao USING (regiao_id)
)
SELECT region || '_' || left(g.nome, 1) || ['A', 'B', 'C', 'D'][room] AS nome, escola_id, serie_id, NULL::INT AS aprova,
       class_size AS qtd_max_alunos, acd AS qtd_professores_acd, pedagogico AS qtd_professores_pedagogico,
       row_number() OVER (ORDER BY escola_id, serie_id, existing_id, room) AS turma_id
FROM rooms JOIN serie g USING (serie_id) LEFT JOIN region_names USING (escola_id), settings

-- Cells by status, and the totals of their best options, at the stored class size.
-- uses: feasibility, select_unconstrained, settings
SELECT (SELECT class_size FROM settings) AS qtd_max_alunos,
       count(*) FILTER (status = 'ok') AS ok_cells,
       count(*) FILTER (status = 'block_too_large') AS oversized_cells,
       count(*) FILTER (status = 'too_few_classes') AS short_cells,
       coalesce(sum(enrolled) FILTER (status = 'ok'), 0)::BIGINT AS enrolled,
       coalesce(sum(admitted), 0)::BIGINT AS admitted, coalesce(sum(classes), 0)::BIGINT AS classes,
       coalesce(sum(cost), 0)::BIGINT AS cost, coalesce(sum(score), 0)::DECIMAL(38, 0) AS score
FROM feasibility LEFT JOIN select_unconstrained USING (escola_id, serie_id)

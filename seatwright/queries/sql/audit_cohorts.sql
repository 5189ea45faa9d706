-- How the draft seats each block.
-- uses: enrolled_roster
SELECT escola_id, serie_id, cluster, count(DISTINCT id) AS size, count(*) FILTER (turma_id IS NULL) AS unseated,
       count(DISTINCT turma_id) AS classes, unseated = 0 AND classes = 1 AS ok
FROM enrolled_roster LEFT JOIN (FROM rascunho_aluno WHERE turma_id IS NOT NULL) USING (id)
GROUP BY escola_id, serie_id, cluster

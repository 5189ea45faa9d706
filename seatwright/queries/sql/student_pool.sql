-- Both rosters with each student's weights.
-- uses: students, weights
SELECT cod, kind, id, escola_id, serie_id, cluster, data_inscricao, peso_inscricao, (s - serie_id) / (5 * s) AS peso_serie
FROM students, weights

-- Demand and weight per grade.
-- uses: demand, weights
SELECT serie_id, sum(demanda)::BIGINT AS demanda, (s - serie_id) / (5 * s) AS peso_serie
FROM demand, weights GROUP BY serie_id, s

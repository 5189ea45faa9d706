-- Rooms and candidate classes per cell.
-- uses: demand, settings
SELECT escola_id, serie_id, demanda, count(turma_id) AS existing_classes,
       CASE WHEN existing_classes = 0 THEN 2 ELSE demanda // class_size + 1 END AS salas,
       salas * greatest(existing_classes, 1) AS candidates
FROM demand LEFT JOIN turma USING (escola_id, serie_id), settings
GROUP BY escola_id, serie_id, demanda, class_size

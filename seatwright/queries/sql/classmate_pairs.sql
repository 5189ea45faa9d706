-- Every ordered pair within a block.
-- uses: enrolled_roster, class_sizing
SELECT a.id, b.id AS id_colega, cluster, escola_id, serie_id, candidates AS shared_classes
FROM enrolled_roster a JOIN enrolled_roster b USING (escola_id, serie_id, cluster)
JOIN class_sizing USING (escola_id, serie_id)

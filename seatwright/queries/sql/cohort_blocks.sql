-- The groups of former classmates.
-- uses: enrolled_roster, settings
SELECT escola_id, serie_id, cluster, count(*) AS size, count(*) OVER (PARTITION BY cluster) > 1 AS split,
       count(*) > class_size AS oversized
FROM enrolled_roster, settings GROUP BY escola_id, serie_id, cluster, class_size

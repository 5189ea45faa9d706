-- The plan's totals per region and grade, per region, and overall.
-- uses: amply_funded_plan, head_counts, settings
WITH totals AS (
    SELECT ['region_grade', 'region', NULL, 'total'][grouping(regiao_id, serie_id) + 1] AS level, regiao_id, serie_id,
           sum(p.enrolled)::BIGINT AS enrolled, sum(applicants)::BIGINT AS applicants,
           sum(admitted)::BIGINT AS admitted, sum(classes)::BIGINT AS classes, sum(cost)::BIGINT AS cost
    FROM amply_funded_plan p JOIN head_counts USING (escola_id, serie_id) LEFT JOIN escola USING (escola_id)
    GROUP BY ROLLUP (regiao_id, serie_id) HAVING count(*) > 0
)
SELECT totals.*, admitted / nullif(applicants, 0) AS admission_rate,
       (enrolled + admitted) / nullif(classes * class_size, 0) AS occupancy
FROM totals, settings

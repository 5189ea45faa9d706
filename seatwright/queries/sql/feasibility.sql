-- Whether each cell, and the whole plan, can seat the continuing students.
-- uses: head_counts, cohort_blocks, fewest_classes, class_sizing, settings
WITH largest AS (
    SELECT escola_id, serie_id, max(size) AS size FROM cohort_blocks GROUP BY ALL
), judged AS (
    SELECT escola_id, serie_id, enrolled, coalesce(size, 0) AS largest_block,
           CASE WHEN enrolled = 0 THEN 0 ELSE packed END AS min_classes, coalesce(z.candidates, 0) AS candidates,
           CASE WHEN size > class_size THEN 'block_too_large'
                WHEN packed > z.candidates THEN 'too_few_classes' ELSE 'ok' END AS status,
           enrolled * student_cost + min_classes * class_cost AS min_cost
    FROM head_counts LEFT JOIN largest USING (escola_id, serie_id) LEFT JOIN fewest_classes USING (escola_id, serie_id)
    LEFT JOIN class_sizing z USING (escola_id, serie_id), settings
)
SELECT judged.*, coalesce(sum(min_cost) OVER (), 0) <= cost_limit AS within_budget,
       within_budget AND bool_and(status = 'ok') OVER () AS plan_feasible
FROM judged, settings

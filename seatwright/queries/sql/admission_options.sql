-- Classes, cost and score for each number of applicants that a cell can admit.
-- uses: feasibility, queues, weights, settings
WITH prefixes AS (
    SELECT escola_id, serie_id, queue_place AS admitted, rank_total FROM queues
    UNION ALL SELECT escola_id, serie_id, 0, 0 FROM feasibility
)
SELECT escola_id, serie_id, admitted,
       greatest(min_classes, (enrolled + admitted + class_size - 1) // class_size) AS classes,
       (enrolled + admitted) * student_cost + classes * class_cost AS cost,
       (20 * (s - serie_id) * (enrolled * n + rank_total)
           - s * n * (classes * class_size - enrolled - admitted))::DECIMAL(38, 0) AS score
FROM feasibility JOIN prefixes USING (escola_id, serie_id), weights, settings
WHERE status = 'ok' AND enrolled + admitted <= candidates * class_size

-- The fewest classes that hold each cell's blocks, by trying every block in every class.
-- uses: cohort_blocks, settings
WITH RECURSIVE attempts (escola_id, serie_id, sizes, loads, seats) AS (
    SELECT escola_id, serie_id, list(size ORDER BY size DESC), []::BIGINT[], class_size
    FROM cohort_blocks, settings GROUP BY escola_id, serie_id, class_size HAVING NOT bool_or(oversized)
    UNION
    SELECT escola_id, serie_id, sizes[2:],
           list_sort(loads[:class - 1] || [coalesce(loads[class], 0) + sizes[1]] || loads[class + 1:]), seats
    FROM (SELECT *, unnest(generate_series(1, len(loads) + 1)) AS class FROM attempts)
    WHERE coalesce(loads[class], 0) + sizes[1] <= seats
)
SELECT escola_id, serie_id, min(len(loads)) AS packed FROM attempts WHERE len(sizes) = 0 GROUP BY ALL

-- The planned students, followed year by year.
-- uses: amply_funded_plan, settings
WITH RECURSIVE followed (ahead, escola_id, serie_id, pupils) AS (
    SELECT 0, escola_id, serie_id, enrolled + admitted FROM amply_funded_plan WHERE enrolled + admitted > 0
    UNION ALL
    SELECT ahead + 1, escola_id, s.serie_id, pupils
    FROM followed f JOIN serie s ON s.serie_id = f.serie_id + 1 WHERE ativa = 1 AND ahead < 3
)
SELECT planned_year + ahead AS ano, escola_id, serie_id, pupils AS students,
       (pupils + class_size - 1) // class_size AS min_classes
FROM followed, settings

-- Students and schools per roster view and grade.
-- uses: students
SELECT CASE kind WHEN 'matriculado' THEN 'base_matriculados' ELSE 'base_formulario' END AS view_name,
       serie_id, count(*) AS students, count(DISTINCT escola_id) AS schools
FROM students GROUP BY ALL

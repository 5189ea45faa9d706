-- Enrolled students and applicants per cell.
-- uses: students
SELECT escola_id, serie_id, count(*) FILTER (kind = 'matriculado') AS enrolled,
       count(*) FILTER (kind = 'formulario') AS applicants
FROM students GROUP BY ALL

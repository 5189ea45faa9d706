-- Enrolled students and applicants with the same cleaned person number.
-- uses: students
WITH numbered AS (
    SELECT *, regexp_replace(cpf, '[^0-9]', '', 'g') AS digits, lpad(digits, 11, '0') AS clean_cpf
    FROM students WHERE len(digits) <= 11 AND regexp_matches(digits, '[1-9]')
)
SELECT e.id AS enrolled_id, a.id AS applicant_id, clean_cpf, e.cpf = a.cpf AS same_text,
       e.escola_id = a.escola_id AND e.serie_id = a.serie_id AS same_cell
FROM numbered e JOIN numbered a USING (clean_cpf) WHERE e.kind = 'matriculado' AND a.kind = 'formulario'

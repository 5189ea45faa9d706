-- The target grade of every form.
-- uses: settings
SELECT id, escola_id, ano_referencia, f.serie_id AS current_grade,
       TRY_CAST(f.serie_id + (planned_year::HUGEINT - ano_referencia) * (1 - same_year) AS BIGINT) AS serie_id
FROM formulario_inscricao f, settings

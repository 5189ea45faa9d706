-- Rows, nulls and blanks per column of the seven inputs.
WITH cell_values AS (
    SELECT 'aluno' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM aluno)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'formulario_inscricao', * FROM (SELECT COLUMNS(*)::VARCHAR FROM formulario_inscricao)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'turma', * FROM (SELECT COLUMNS(*)::VARCHAR FROM turma)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'serie', * FROM (SELECT COLUMNS(*)::VARCHAR FROM serie)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'escola', * FROM (SELECT COLUMNS(*)::VARCHAR FROM escola)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'regiao', * FROM (SELECT COLUMNS(*)::VARCHAR FROM regiao)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'parametro', * FROM (SELECT COLUMNS(*)::VARCHAR FROM parametro)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count
FROM cell_values GROUP BY ALL

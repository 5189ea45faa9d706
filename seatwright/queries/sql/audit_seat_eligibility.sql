-- A verdict on each draft seat.
-- uses: draft_seats, students
SELECT kind, id, turma_id,
       CASE WHEN cod IS NULL THEN 'not_on_roster'
            WHEN c.turma_id IS NULL THEN 'unknown_class'
            WHEN c.escola_id IS DISTINCT FROM s.escola_id OR c.serie_id IS DISTINCT FROM s.serie_id THEN 'wrong_cell'
            WHEN aberta IS DISTINCT FROM 1 THEN 'closed_class'
            ELSE 'ok' END AS verdict
FROM draft_seats LEFT JOIN students s USING (kind, id) LEFT JOIN rascunho_turma c USING (turma_id)

-- Empty seats per draft class.
-- uses: audit_seat_eligibility, settings
SELECT turma_id, escola_id, serie_id, count(*) FILTER (verdict IN ('ok', 'closed_class')) AS seats,
       max(CASE WHEN aberta = 1 THEN class_size ELSE 0 END) - seats AS empty_seats, empty_seats * 0.01::DOUBLE AS penalty
FROM rascunho_turma LEFT JOIN audit_seat_eligibility USING (turma_id), settings GROUP BY turma_id, escola_id, serie_id

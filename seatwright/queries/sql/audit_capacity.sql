-- The load of each draft class against its capacity.
-- uses: draft_seats, settings
SELECT turma_id, count(*) FILTER (kind = 'matriculado') AS enrolled, count(*) FILTER (kind = 'formulario') AS applicants,
       max(CASE WHEN aberta = 1 THEN class_size ELSE 0 END) AS capacity,
       greatest(enrolled + applicants - capacity, 0) AS excess, excess = 0 AS ok
FROM rascunho_turma FULL JOIN draft_seats USING (turma_id), settings GROUP BY turma_id

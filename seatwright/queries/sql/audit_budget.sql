-- The cost of the draft against the budget.
-- uses: draft_seats, settings
WITH counts AS (
    SELECT (SELECT count(*) FROM draft_seats) AS seats,
           (SELECT count(*) FROM rascunho_turma WHERE aberta = 1) AS open_classes
)
SELECT seats, open_classes, seats * student_cost AS custo_alunos, open_classes * class_cost AS custo_professores,
       custo_alunos + custo_professores AS custo_total, cost_limit - custo_total AS headroom, headroom >= 0 AS ok
FROM counts, settings

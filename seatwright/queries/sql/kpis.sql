-- The totals of the plan.
-- uses: amply_funded_plan, feasibility, settings
WITH totals AS (
    SELECT coalesce(sum(enrolled), 0)::BIGINT AS e, coalesce(sum(admitted), 0)::BIGINT AS a,
           coalesce(sum(classes), 0)::BIGINT AS k, coalesce(sum(cost), 0)::BIGINT AS spent
    FROM amply_funded_plan
)
SELECT e AS qtd_alunos_matriculados, a AS qtd_alunos_formulario, e + a AS qtd_alunos, k AS qtd_turmas_abertas,
       k * class_size - e - a AS qtd_vagas_remanescentes, (e + a) * student_cost AS custo_alunos,
       k * class_cost AS custo_professores, spent AS custo_total
FROM totals, settings WHERE NOT EXISTS (FROM feasibility WHERE NOT plan_feasible)

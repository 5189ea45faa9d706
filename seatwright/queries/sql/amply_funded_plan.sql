-- The plan when the budget covers every cell's best option. It raises an error for a budget that binds.
-- uses: select_unconstrained, feasibility, settings
SELECT escola_id, serie_id, enrolled, admitted, classes, cost, score
FROM select_unconstrained JOIN feasibility USING (escola_id, serie_id), settings
WHERE plan_feasible
QUALIFY CASE WHEN sum(cost) OVER () <= cost_limit THEN true ELSE error('the budget binds') END

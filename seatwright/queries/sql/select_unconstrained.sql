-- Each cell's best option.
-- uses: admission_options, head_counts
SELECT escola_id, serie_id, admitted, applicants - admitted AS refused, classes, cost,
       cost - min(cost) OVER (PARTITION BY escola_id, serie_id) AS extra_cost, score
FROM admission_options JOIN head_counts USING (escola_id, serie_id)
QUALIFY row_number() OVER (PARTITION BY escola_id, serie_id ORDER BY score DESC, cost, admitted DESC) = 1

-- Which candidate classes open.
-- uses: candidate_classes, amply_funded_plan
SELECT turma_id, escola_id, serie_id, row_number() OVER (PARTITION BY escola_id, serie_id ORDER BY turma_id) AS slot,
       slot <= classes AS opened
FROM candidate_classes JOIN amply_funded_plan USING (escola_id, serie_id)

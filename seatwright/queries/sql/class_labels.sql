-- Candidate classes and schools per class name.
-- uses: candidate_classes
SELECT nome, count(*) AS classes, count(DISTINCT escola_id) AS schools FROM candidate_classes GROUP BY nome

-- People whose forms disagree, or whose kept form is not their earliest.
-- uses: parse_signup_time
WITH people AS (
    SELECT min(id) AS kept_id, cpf, count(*) AS forms, count(DISTINCT escola_id) AS schools,
           count(DISTINCT serie_id::HUGEINT - ano_referencia) AS cohorts, min(signed_up) AS earliest_signup
    FROM formulario_inscricao JOIN parse_signup_time USING (id) GROUP BY cpf
)
SELECT people.*, earliest_signup IS NOT NULL AND (signed_up IS NULL OR signed_up > earliest_signup) AS loses_priority
FROM people JOIN parse_signup_time ON id = kept_id
WHERE schools > 1 OR cohorts > 1 OR loses_priority

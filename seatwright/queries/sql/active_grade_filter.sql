-- People per target grade, and whether it is offered.
-- uses: dedup_enrolled, dedup_applicants, promote_enrolled, promote_applicants
SELECT kind, serie_id, serie_id IN (SELECT serie_id FROM serie WHERE ativa = 1) AS offered, count(*) AS people
FROM (
    SELECT 'matriculado' AS kind, serie_id FROM promote_enrolled SEMI JOIN dedup_enrolled USING (id)
    UNION ALL SELECT 'formulario', serie_id FROM promote_applicants SEMI JOIN dedup_applicants USING (id)
)
WHERE serie_id IS NOT NULL GROUP BY kind, serie_id

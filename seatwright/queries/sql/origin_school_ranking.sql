-- The ten most frequent day schools per region.
-- uses: applicant_roster
WITH counted AS (
    SELECT regiao_id, lower(trim(regexp_replace(nome_escola_origem, '[ \t\r\n]+', ' ', 'g'), ' ')) AS origin,
           count(*) AS applicants
    FROM applicant_roster LEFT JOIN escola USING (escola_id) WHERE origin <> '' GROUP BY ALL
)
SELECT regiao_id, (row_number() OVER (PARTITION BY regiao_id ORDER BY applicants DESC, origin))::INT AS place,
       origin, applicants
FROM counted QUALIFY place <= 10

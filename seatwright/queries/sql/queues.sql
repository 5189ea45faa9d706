-- Each cell's applicants in sign-up order.
-- uses: applicant_roster
SELECT *, row_number() OVER queue AS queue_place, sum(signup_rank) OVER queue AS rank_total
FROM applicant_roster WINDOW queue AS (PARTITION BY escola_id, serie_id ORDER BY data_inscricao, id)

-- Unseated applicants, with the number of later ones whom the draft seats.
-- uses: applicant_roster, audit_seat_eligibility
WITH flagged AS (
    SELECT id, escola_id, serie_id, data_inscricao,
           id IN (SELECT id FROM audit_seat_eligibility WHERE kind = 'formulario' AND verdict = 'ok') AS seated
    FROM applicant_roster
)
SELECT w.id, escola_id, serie_id, w.data_inscricao, count(*) AS overtaken_by
FROM flagged w JOIN flagged s USING (escola_id, serie_id)
WHERE NOT w.seated AND s.seated AND s.data_inscricao > w.data_inscricao GROUP BY ALL

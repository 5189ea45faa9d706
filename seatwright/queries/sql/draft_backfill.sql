-- Waiting applicants matched with the draft's free seats, lowest class id first.
-- uses: applicant_roster, audit_applicant_once, audit_capacity
WITH free AS (
    SELECT turma_id, escola_id, serie_id, unnest(range(capacity - enrolled - applicants)) AS seat
    FROM rascunho_turma JOIN audit_capacity USING (turma_id)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY escola_id, serie_id ORDER BY turma_id, seat) AS place FROM free
), waiting AS (
    SELECT id, escola_id, serie_id,
           row_number() OVER (PARTITION BY escola_id, serie_id ORDER BY data_inscricao, id) AS place
    FROM applicant_roster WHERE id IN (SELECT id FROM audit_applicant_once WHERE seats = 0)
)
SELECT waiting.*, turma_id FROM waiting JOIN numbered USING (escola_id, serie_id, place)

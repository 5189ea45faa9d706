-- The objective of the draft.
-- uses: audit_seat_eligibility, student_pool, vacancy_penalty
WITH rewards AS (
    SELECT count(*) AS seats, coalesce(fsum(peso_inscricao * peso_serie), 0) AS reward
    FROM audit_seat_eligibility JOIN student_pool USING (kind, id) WHERE verdict IN ('ok', 'closed_class')
), vacant AS (
    SELECT coalesce(sum(empty_seats), 0)::BIGINT AS empty_seats FROM vacancy_penalty
)
SELECT seats, reward, empty_seats, reward - empty_seats * 0.01::DOUBLE AS objective FROM rewards, vacant

-- Checks and violations per rule.
-- uses: audit_seat_eligibility, audit_enrolled_placed, audit_applicant_once, audit_cohorts, audit_capacity, audit_budget
WITH rules (rule, checked, violations) AS (
    SELECT 'seat_eligibility', count(*), count(*) FILTER (verdict <> 'ok') FROM audit_seat_eligibility
    UNION ALL SELECT 'enrolled_placed', count(*), count(*) FILTER (NOT ok) FROM audit_enrolled_placed
    UNION ALL SELECT 'applicant_once', count(*), count(*) FILTER (NOT ok) FROM audit_applicant_once
    UNION ALL SELECT 'cohorts', count(*), count(*) FILTER (NOT ok) FROM audit_cohorts
    UNION ALL SELECT 'capacity', count(*), count(*) FILTER (NOT ok) FROM audit_capacity
    UNION ALL SELECT 'budget', count(*), count(*) FILTER (NOT ok) FROM audit_budget
)
SELECT *, max(violations) OVER () = 0 AS plan_valid FROM rules

-- The number of applicants (n) and the grade ceiling (s) that all weights depend on.
-- uses: applicant_roster, demand
SELECT (SELECT greatest(count(*), 1) FROM applicant_roster)::HUGEINT AS n,
       (SELECT coalesce(max(serie_id) + 1, 1) FROM demand)::HUGEINT AS s

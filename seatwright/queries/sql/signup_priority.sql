-- Every roster applicant's sign-up rank and weight.
-- uses: applicant_roster
SELECT id, data_inscricao, signup_rank, peso_inscricao FROM applicant_roster

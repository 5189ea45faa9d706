-- Both rosters in one list.
-- uses: enrolled_roster, applicant_roster
SELECT cod, 'matriculado' AS kind, id, cpf, escola_id, serie_id, cluster, 1::DOUBLE AS peso_inscricao FROM enrolled_roster
UNION ALL BY NAME
SELECT cod, 'formulario' AS kind, id, cpf, escola_id, serie_id, data_inscricao, peso_inscricao FROM applicant_roster

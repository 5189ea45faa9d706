-- Records joined by chains of shared numbers and addresses, by following every chain.
WITH RECURSIVE records AS (
    SELECT concat('matriculado_', id) AS cod, cpf, email_aluno FROM aluno
    UNION ALL SELECT concat('formulario_', id), cpf, email_aluno FROM formulario_inscricao
), carried AS (
    SELECT cod, lpad(digits, 11, '0') AS value
    FROM (SELECT cod, regexp_replace(cpf, '[^0-9]', '', 'g') AS digits FROM records)
    WHERE len(digits) <= 11 AND regexp_matches(digits, '[1-9]')
    UNION ALL
    SELECT cod, translate(trim(email_aluno, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM records WHERE contains(email_aluno, '@')
), usable AS (
    SELECT * FROM carried QUALIFY count(*) OVER (PARTITION BY value) <= 25
), links AS MATERIALIZED (
    SELECT DISTINCT a.cod AS source, b.cod AS target FROM usable a JOIN usable b USING (value) WHERE a.cod <> b.cod
), reached (cod, other) AS (
    SELECT cod, cod FROM records
    UNION SELECT cod, target FROM reached JOIN links ON source = other
)
SELECT cod, min(other) AS person, count(*) AS records FROM reached GROUP BY cod

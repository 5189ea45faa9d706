-- The nine settings, each with its value or with what is wrong with it.
WITH required AS (
    SELECT unnest([
        'ano_planejamento', 'otimiza_dentro_do_ano', 'possibilita_abertura_novas_turmas', 'qtd_max_alunos',
        'qtd_professores_acd', 'qtd_professores_pedagogico', 'custo_aluno', 'custo_professor', 'limite_custo'
    ]) AS chave
), judged AS (
    SELECT chave,
           CASE WHEN regexp_full_match(valor, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(valor, ' ') AS BIGINT) END AS number,
           CASE WHEN valor IS NULL THEN 'missing'
                WHEN number IS NULL THEN 'not_integer'
                WHEN number < 0 OR (chave = 'qtd_max_alunos' AND number = 0) THEN 'out_of_range'
                WHEN chave IN ('otimiza_dentro_do_ano', 'possibilita_abertura_novas_turmas') AND number > 1
                    THEN 'out_of_range'
                ELSE 'ok' END AS status
    FROM required LEFT JOIN parametro USING (chave)
)
SELECT chave, CASE WHEN status = 'ok' THEN number END AS valor, status FROM judged

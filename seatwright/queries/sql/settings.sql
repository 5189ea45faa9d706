-- The settings as one row.
-- uses: parameters
SELECT v['ano_planejamento'] AS planned_year,
       v['otimiza_dentro_do_ano'] AS same_year,
       v['possibilita_abertura_novas_turmas'] AS expands,
       v['qtd_max_alunos'] AS class_size,
       v['qtd_professores_acd'] AS acd,
       v['qtd_professores_pedagogico'] AS pedagogico,
       v['custo_aluno'] AS student_cost,
       (acd + pedagogico) * v['custo_professor'] AS class_cost,
       v['limite_custo'] AS cost_limit
FROM (SELECT map_from_entries(list((chave, valor))) AS v FROM parameters)

-- The distinct seats of the draft.
SELECT * FROM (
    SELECT 'matriculado' AS kind, id, turma_id FROM rascunho_aluno
    UNION SELECT 'formulario', id, turma_id FROM rascunho_formulario
)
WHERE id IS NOT NULL AND turma_id IS NOT NULL

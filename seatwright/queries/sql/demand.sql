-- The students who need a seat, per cell.
-- uses: head_counts, settings
WITH gated AS (
    SELECT escola_id, serie_id, enrolled, CASE WHEN serie_id <= 100 * expands THEN applicants ELSE 0 END AS applicants
    FROM head_counts, settings
)
SELECT *, enrolled + applicants AS demanda FROM gated WHERE demanda > 0

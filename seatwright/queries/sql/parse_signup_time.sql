-- Each form's sign-up time, or why it has none.
WITH split AS (
    SELECT id, trim(data_inscricao, ' ') AS text,
           regexp_extract(text, '^(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?$',
                          ['d', 'mo', 'y', 'h', 'mi', 's']) AS a,
           regexp_extract(text, '^(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d):(\d\d)(?::(\d\d))?)?$',
                          ['y', 'mo', 'd', 'h', 'mi', 's']) AS b
    FROM formulario_inscricao
), fields AS (
    SELECT id, text, ('0' || a.y || b.y)::INT AS y,
           TRY_CAST(concat(a.y, b.y, '-', a.mo, b.mo, '-', a.d, b.d) AS DATE) AS day,
           ('0' || a.h || b.h)::INT AS h, ('0' || a.mi || b.mi)::INT AS mi, ('0' || a.s || b.s)::INT AS s
    FROM split
)
SELECT id,
       CASE WHEN y > 0 AND h < 24 AND mi < 60 AND s < 60
            THEN day::TIMESTAMP + to_seconds(h * 3600 + mi * 60 + s) END AS signed_up,
       CASE WHEN signed_up IS NOT NULL THEN 'ok' WHEN text <> '' THEN 'unreadable' ELSE 'missing' END AS status
FROM fields

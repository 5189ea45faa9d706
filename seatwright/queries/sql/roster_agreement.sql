-- How rosters and seats agree when they come from one run.
-- uses: lasting_roster_views
SELECT view_name, count(cod) AS considered, count(*) FILTER (seated) AS seated,
       0::BIGINT AS off_roster, 0::BIGINT AS wrong_cell
FROM (VALUES ('base_matriculados'), ('base_formulario')) views(view_name)
LEFT JOIN lasting_roster_views USING (view_name) GROUP BY view_name

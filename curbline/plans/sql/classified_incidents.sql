-- The incidents of 2014 through 2026, located or not, with their flags.
SELECT i.* EXCLUDE (year, primary_type), f.* EXCLUDE (incident_id),
       year(date)::INTEGER AS year, strftime(date, '%Y-%m') AS year_month, (arrest IS TRUE)::INTEGER AS is_arrest
FROM incidents i JOIN {{offense_features}} f USING (incident_id)
WHERE year(date) BETWEEN 2014 AND 2026

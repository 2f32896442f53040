SELECT incident_id, date, year(date)::INTEGER AS year, x, y
FROM incidents JOIN {{project_points}} USING (incident_id)
WHERE year(date) BETWEEN 2014 AND 2026 AND abs(x - 80803.16843219422::DOUBLE) > 0.001

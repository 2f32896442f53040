WITH bookings AS (
    SELECT *, [upper(trim(entry, ' ')) FOR entry IN string_split(charges, '|') IF trim(entry, ' ') != ''] AS entries
    FROM arrests
    WHERE year(arrest_date) BETWEEN 2014 AND 2026
)
SELECT strftime(arrest_date, '%Y-%m') AS year_month, charge, count(DISTINCT arrest_id) AS bookings,
       count(DISTINCT arrest_id) FILTER (charge = entries[1]) AS lead_bookings,
       count(DISTINCT arrest_id) FILTER (charge_type = 'F') AS felony_bookings
FROM (SELECT *, unnest(entries) AS charge FROM bookings)
GROUP BY 1, 2

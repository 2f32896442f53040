WITH records AS (
    SELECT case_number, incident_id, arrest, date FROM incidents
    UNION ALL BY NAME SELECT case_number, arrest_id, arrest_date FROM arrests
), cases AS (
    SELECT upper(trim(case_number, ' ')) AS case_number, bool_or(arrest IS TRUE) AS flagged,
           count(incident_id) AS incident_count, count(DISTINCT arrest_id) AS booking_count,
           min(date) AS first_date, min(arrest_date) AS first_arrest_date
    FROM records
    WHERE trim(case_number, ' ') != ''
    GROUP BY 1
)
SELECT case_number,
       CASE WHEN incident_count = 0 THEN 'booking_without_incident' WHEN flagged THEN 'flag_without_booking'
            ELSE 'booking_without_flag' END AS finding,
       incident_count, booking_count, first_date, first_arrest_date
FROM cases
WHERE flagged != (booking_count > 0)

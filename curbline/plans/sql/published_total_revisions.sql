WITH updated AS {{upsert_incident_updates}}, old_totals AS (
    UNPIVOT {{monthly_total}} ON COLUMNS('^total_') INTO NAME measure VALUE was
), new_totals AS (
    UNPIVOT (WITH incidents AS (FROM updated) FROM {{monthly_total}}) ON COLUMNS('^total_') INTO NAME measure VALUE now
)
SELECT year_month, measure, coalesce(was, 0) AS old_value, coalesce(now, 0) AS new_value,
       new_value - old_value AS revision, was IS NULL AS new_month
FROM old_totals FULL JOIN new_totals USING (year_month, measure)
WHERE revision != 0

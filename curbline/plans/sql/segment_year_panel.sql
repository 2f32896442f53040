WITH panel AS (
    SELECT trans_id, year, coalesce(yearly_total_crimes, 0) AS total_crimes,
           coalesce(yearly_violent_count, 0) AS violent_count, coalesce(yearly_gun_poss_count, 0) AS gun_poss_count,
           coalesce(yearly_violent_arrests, 0) AS violent_arrests
    FROM (SELECT DISTINCT trans_id FROM streets WHERE trans_id IS NOT NULL)
    CROSS JOIN (SELECT range::INTEGER AS year FROM range(2014, 2027))
    LEFT JOIN {{yearly_street_counts}} USING (trans_id, year)
)
SELECT *, violent_count - lag(violent_count) OVER so_far AS violent_change,
       sum(violent_count) OVER so_far::BIGINT AS violent_to_date,
       year - max(year) FILTER (violent_count > 0) OVER so_far AS years_since_violent
FROM panel
WINDOW so_far AS (PARTITION BY trans_id ORDER BY year)

WITH lengths AS (
    SELECT trans_id, sum(length_m ORDER BY street_id) AS length_m
    FROM {{street_lengths}} JOIN streets USING (street_id)
    WHERE trans_id IS NOT NULL
    GROUP BY trans_id
), densities AS (
    SELECT trans_id, length_m, coalesce(s.violent_count, 0) AS violent_count,
           1000 * coalesce(s.violent_count, 0) / nullif(length_m, 0) AS violent_per_km
    FROM lengths LEFT JOIN {{segment_summary}} s USING (trans_id)
)
SELECT *,
       if(violent_per_km > 0,
          1 + 5 * (rank() OVER (peers ORDER BY violent_per_km) - 1) // count(*) OVER peers,
          0)::INTEGER AS shade
FROM densities
WINDOW peers AS (PARTITION BY violent_per_km > 0)

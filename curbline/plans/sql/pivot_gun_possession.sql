PIVOT (SELECT year, strftime((year_month || '-01')::DATE, '%b') AS month, total_gun_poss_count FROM {{monthly_total}})
ON month IN ('Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec')
USING max(total_gun_poss_count)

SELECT area_id, community, geometry,
       CASE WHEN number = floor(number) THEN try_cast(number AS INTEGER) END AS community_area
FROM (SELECT *, try_cast(area_num_1 AS DOUBLE) AS number FROM communities)

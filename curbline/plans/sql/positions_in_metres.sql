-- The relation `positions` with x and y in EPSG:26916; null far outside the zone.
WITH ellipsoid AS (
    SELECT f / (2 - f) AS n, sqrt(f * (2 - f)) AS e FROM (SELECT 1 / 298.257222101::DOUBLE AS f)
), series AS (
    SELECT e,
           0.9996::DOUBLE * 6378137 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius,
           n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 + 41 * n ^ 4 / 180 AS a1,
           13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 + 557 * n ^ 4 / 1440 AS a2,
           61 * n ^ 3 / 240 - 103 * n ^ 4 / 140 AS a3,
           49561 * n ^ 4 / 161280 AS a4
    FROM ellipsoid
), angles AS (
    SELECT *,
           CASE WHEN isfinite(longitude) AND longitude BETWEEN -97 AND -77 THEN radians(longitude + 87) END AS lam,
           CASE WHEN isfinite(latitude) AND latitude BETWEEN 0 AND 84 THEN radians(latitude) END AS phi
    FROM positions
), conformal AS (
    SELECT *, sinh(asinh(tan(phi)) - e * atanh(e * sin(phi))) AS tau FROM angles, series
), sphere AS (
    SELECT *, atan2(tau, cos(lam)) AS xi, asinh(sin(lam) / sqrt(tau ^ 2 + cos(lam) ^ 2)) AS eta FROM conformal
)
SELECT * EXCLUDE (e, radius, a1, a2, a3, a4, lam, phi, tau, xi, eta),
       500000 + radius * (eta + a1 * cos(2 * xi) * sinh(2 * eta) + a2 * cos(4 * xi) * sinh(4 * eta)
                              + a3 * cos(6 * xi) * sinh(6 * eta) + a4 * cos(8 * xi) * sinh(8 * eta)) AS x,
       radius * (xi + a1 * sin(2 * xi) * cosh(2 * eta) + a2 * sin(4 * xi) * cosh(4 * eta)
                    + a3 * sin(6 * xi) * cosh(6 * eta) + a4 * sin(8 * xi) * cosh(8 * eta)) AS y
FROM sphere

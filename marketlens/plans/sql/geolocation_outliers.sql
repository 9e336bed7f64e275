-- Coordinate samples beyond the 1.5 IQR fences of latitude or longitude (interpolated quartiles).
WITH q AS (
  SELECT quantile_cont(geolocation_lat, 0.25) AS lat_q1, quantile_cont(geolocation_lat, 0.75) AS lat_q3,
         quantile_cont(geolocation_lng, 0.25) AS lng_q1, quantile_cont(geolocation_lng, 0.75) AS lng_q3
  FROM geolocation
), f AS (
  SELECT lat_q1 - 1.5 * (lat_q3 - lat_q1) AS lat_lo, lat_q3 + 1.5 * (lat_q3 - lat_q1) AS lat_hi,
         lng_q1 - 1.5 * (lng_q3 - lng_q1) AS lng_lo, lng_q3 + 1.5 * (lng_q3 - lng_q1) AS lng_hi
  FROM q
), flagged AS (
  SELECT g.*,
         coalesce(g.geolocation_lat < f.lat_lo OR g.geolocation_lat > f.lat_hi, false) AS lat_outlier,
         coalesce(g.geolocation_lng < f.lng_lo OR g.geolocation_lng > f.lng_hi, false) AS lng_outlier
  FROM geolocation g CROSS JOIN f
)
SELECT * FROM flagged WHERE lat_outlier OR lng_outlier

-- Distinct geolocation rows, nulls comparing equal.
SELECT DISTINCT * FROM geolocation

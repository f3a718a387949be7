WITH d AS (
    SELECT c.contact_id, f.facility_id,
           1.60934 * 2 * 3961 * asin(sqrt(
               pow(sin((radians(f.lat) - radians(c.lat)) / 2), 2)
               + cos(radians(c.lat)) * cos(radians(f.lat)) * pow(sin((radians(f.lon) - radians(c.lon)) / 2), 2)
           )) AS distance_km
    FROM contacts c, facilities f
    WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL AND f.lat IS NOT NULL AND f.lon IS NOT NULL
)
SELECT contact_id, arg_min(facility_id, (distance_km, facility_id)) AS facility_id, min(distance_km) AS distance_km
FROM d
GROUP BY contact_id

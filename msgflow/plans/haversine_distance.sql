SELECT c.contact_id, c.facility_id,
       1.60934 * 2 * 3961 * asin(sqrt(
           pow(sin((radians(f.lat) - radians(c.lat)) / 2), 2)
           + cos(radians(c.lat)) * cos(radians(f.lat)) * pow(sin((radians(f.lon) - radians(c.lon)) / 2), 2)
       )) AS distance_km
FROM contacts c JOIN facilities f ON f.facility_id = c.facility_id

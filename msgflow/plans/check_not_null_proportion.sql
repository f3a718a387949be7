SELECT district, count(facility_id)::DOUBLE / count(*) AS proportion
FROM contacts
GROUP BY district
HAVING count(facility_id)::DOUBLE / count(*) < 0.97 OR count(facility_id)::DOUBLE / count(*) > 1

-- Facility places of service and sentinels with display labels (DuckDB dialect).
SELECT place_of_service_key AS PlaceOfServiceKey, place_of_service_epic_id AS PlaceOfServiceEpicId,
       name AS PlaceOfServiceName,
       CASE WHEN place_of_service_key > 0 THEN name || ' [' || substr(place_of_service_epic_id, 1, 24) || ']'
            ELSE name END AS PlaceOfService,
       type AS PlaceOfServiceType
FROM place_of_service_dim
WHERE place_of_service_key < 1 OR id_type = 'EpicFacilityProfileId'

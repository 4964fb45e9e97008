-- A copy of the material master.
SELECT material, description, material_type, base_unit, category, planner, lead_time_days, storage_locations,
    CAST(created_at AS TIMESTAMP) AS created_at
FROM material_master

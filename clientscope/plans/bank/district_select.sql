-- District id, name and region under new names.
SELECT A1 AS district_id, A2 AS district_name, A3 AS region FROM districts

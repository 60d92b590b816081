-- The five tables of a freshly registered bank database.
SELECT table_name FROM (VALUES ('account'), ('district'), ('loan'), ('orden'), ('trans')) t(table_name)

-- For each lower-cased name, the city that answers lookups.
SELECT lower(name) AS text, * FROM cities QUALIFY id = min(id) OVER (PARTITION BY lower(name))

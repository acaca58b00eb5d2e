SELECT c.*, a.id AS answering_id, a.country_code AS answering_code,
       c.country_code <> a.country_code AS code_differs
FROM cities c
JOIN answering_cities a ON a.text = lower(c.name) AND a.id <> c.id

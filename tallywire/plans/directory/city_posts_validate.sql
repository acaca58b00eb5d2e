SELECT
    seq,
    CASE
        WHEN json_type(post) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
        WHEN json_type(post, '$.name') IS DISTINCT FROM 'VARCHAR' THEN 'bad_name'
        WHEN json_type(post, '$.country_code') IS DISTINCT FROM 'VARCHAR' THEN 'bad_country_code'
    END AS reason,
    CASE WHEN reason IS NULL THEN post ->> '$.name' END AS name,
    CASE WHEN reason IS NULL THEN post ->> '$.country_code' END AS country_code
FROM (SELECT seq, try_cast(body AS JSON) AS post FROM city_posts)

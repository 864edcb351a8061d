-- Profiles with codes stripped of spaces and tabs and a canonical star sign.
SELECT user_id,
       NULLIF(trim(sex, ' ' || chr(9)), '') AS sex,
       NULLIF(trim(city, ' ' || chr(9)), '') AS city,
       CASE WHEN trim(constellation, ' ' || chr(9)) = '' THEN NULL
            ELSE upper(substr(trim(constellation, ' ' || chr(9)), 1, 1))
                 || lower(substr(trim(constellation, ' ' || chr(9)), 2)) END AS constellation
FROM user_profile

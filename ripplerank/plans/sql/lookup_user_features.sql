-- Age, gender and region per active user with serving defaults.
SELECT u.user_id, coalesce(p.user_age, 25) AS user_age, coalesce(p.user_gender, 0) AS user_gender,
       coalesce(p.user_region, 1) AS user_region
FROM (SELECT DISTINCT user_id FROM behavior_events) u LEFT JOIN user_profiles p ON p.user_id = u.user_id

-- uses: prepare_orders
WITH c AS (
    SELECT count(DISTINCT CASE WHEN device_type_canonical = 'mobile' THEN user_id END) AS users_mobile,
           count(DISTINCT CASE WHEN device_type_canonical = 'desktop' THEN user_id END) AS users_desktop
    FROM prepare_orders WHERE season = 'autumn' AND device_type_canonical IN ('mobile', 'desktop')
)
SELECT users_mobile, users_desktop,
       CASE WHEN users_mobile + users_desktop = 0 THEN NULL ELSE users_mobile::DOUBLE / (users_mobile + users_desktop) END AS share_mobile,
       CASE WHEN users_mobile + users_desktop = 0 THEN NULL ELSE users_desktop::DOUBLE / (users_mobile + users_desktop) END AS share_desktop,
       CASE WHEN users_mobile = 0 THEN NULL ELSE 100.0::DOUBLE * abs(users_mobile - users_desktop) / users_mobile END AS gap_pct
FROM c

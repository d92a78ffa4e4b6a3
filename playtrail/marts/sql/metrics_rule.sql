-- Campaign metrics of the relation credited, which holds interactions paired with ads.
SELECT
    date_interaction, country_code, game, session_creator, social_session_id, campaign_name, adset_id, ad_id, ad_name,
    count(DISTINCT user_id) FILTER (is_install) AS total_social_installs_new,
    count(DISTINCT user_id) FILTER (is_install AND session_age = 0) AS total_users_age0,
    count(DISTINCT user_id) FILTER (is_install AND session_age = 1) AS total_users_age1,
    count(DISTINCT user_id) FILTER (is_install AND session_age = 2) AS total_users_age2,
    count(DISTINCT user_id) FILTER (is_install AND session_age = 3) AS total_users_age3,
    count(DISTINCT user_id) FILTER (is_install AND session_age = 4) AS total_users_age4,
    count(DISTINCT user_id) FILTER (is_install AND session_age = 5) AS total_users_age5,
    count(DISTINCT user_id) FILTER (is_install AND session_age = 6) AS total_users_age6,
    count(DISTINCT user_id) FILTER (is_install AND session_age = 7) AS total_users_age7,
    count(DISTINCT user_id) AS total_social_retarget,
    count(DISTINCT user_id) FILTER (session_age = 0) AS d0_social_retarget,
    count(DISTINCT user_id) FILTER (session_age = 1) AS d1_social_retarget,
    count(DISTINCT user_id) FILTER (session_age = 2) AS d2_social_retarget,
    count(DISTINCT user_id) FILTER (session_age = 3) AS d3_social_retarget,
    count(DISTINCT user_id) FILTER (session_age = 4) AS d4_social_retarget,
    count(DISTINCT user_id) FILTER (session_age = 5) AS d5_social_retarget,
    count(DISTINCT user_id) FILTER (session_age = 6) AS d6_social_retarget,
    count(DISTINCT user_id) FILTER (session_age = 7) AS d7_social_retarget
FROM (SELECT *, acquisition_date = date_interaction AS is_install FROM credited)
GROUP BY ALL

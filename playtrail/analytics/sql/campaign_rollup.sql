WITH ${marts}
SELECT
    CASE grouping(campaign_name, adset_id, ad_id)
        WHEN 0 THEN 'ad' WHEN 1 THEN 'adset' WHEN 3 THEN 'campaign' ELSE 'total'
    END AS level,
    campaign_name, adset_id, ad_id,
    count(DISTINCT session_creator) AS creators, count(DISTINCT (game, social_session_id)) AS social_sessions,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (acquisition_date = date_interaction) AS installs_new
FROM credited
GROUP BY ROLLUP (campaign_name, adset_id, ad_id)
HAVING count(*) > 0

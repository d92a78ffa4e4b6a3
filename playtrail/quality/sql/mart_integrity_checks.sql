${after_daily_runs
    SELECT check_name, checked, violations, violations = 0 AS passed
    FROM (
        SELECT 'properties_id_unique', count(*), count(*) FILTER (n > 1)
        FROM (SELECT count(*) AS n FROM properties GROUP BY id)
        UNION ALL SELECT 'creators_id_unique', count(*), count(*) FILTER (n > 1)
        FROM (SELECT count(*) AS n FROM creators GROUP BY id)
        UNION ALL SELECT 'one_instance_per_day', count(*), count(*) FILTER (n > 1)
        FROM (SELECT count(*) AS n FROM all_instances GROUP BY date, game, social_session_id, user_id)
        UNION ALL SELECT 'one_creator_per_session', count(*), count(*) FILTER (n > 1)
        FROM (SELECT count(DISTINCT id) AS n FROM creators GROUP BY game, social_session_id)
        UNION ALL SELECT 'creator_has_acquisition', count(*), count(*) FILTER (acquisition_date IS NULL) FROM creators
        UNION ALL SELECT 'age_not_negative', count(*), count(*) FILTER (session_age < 0) FROM interactions
        UNION ALL SELECT 'ages_within_total', count(*), count(*) FILTER (
            d0_social_retarget + d1_social_retarget + d2_social_retarget + d3_social_retarget + d4_social_retarget
            + d5_social_retarget + d6_social_retarget + d7_social_retarget > total_social_retarget
        )
        FROM metrics
    ) checks (check_name, checked, violations)
}

${after_daily_runs FROM all_instances}

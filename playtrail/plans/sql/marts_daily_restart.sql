${after_daily_runs ${partition_summary}}

${after_daily_runs FROM metrics}

${after_daily_runs FROM properties}

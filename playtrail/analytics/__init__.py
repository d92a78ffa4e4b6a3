"""Reports on sessions, players, experiments, social sessions and campaigns. Only ``estimates`` is approximate."""

${session_creators_full}

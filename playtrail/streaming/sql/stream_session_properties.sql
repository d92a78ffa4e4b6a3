${session_properties_full}

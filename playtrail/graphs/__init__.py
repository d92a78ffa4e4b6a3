"""Graph analytics jobs for the visit, recruitment and account-device graphs."""

"""Data quality audits for the raw feeds, the stored marts, and the heuristics used by the social marts."""

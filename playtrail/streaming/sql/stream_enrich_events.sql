${events_enriched}

"""Star schema analytics: the seven standard queries, their report and additional breakdowns."""

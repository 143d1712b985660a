"""DataFrame-to-DataFrame operators: reports, summaries, checks, journeys."""

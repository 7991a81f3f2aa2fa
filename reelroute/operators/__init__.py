"""DataFrame -> DataFrame operators: cleaning, relational helpers, summaries, concentration, audits."""

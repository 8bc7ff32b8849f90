"""DataFrame operators: cleaning, dedupe, summaries, quality rules, merges and upkeep."""

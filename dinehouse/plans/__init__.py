"""The warehouse layers: dimensions, facts, daily and trailing summaries, reports."""

"""The silver, gold, report, quality, load and merge jobs."""

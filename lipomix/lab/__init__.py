"""Laboratory data: sheets, the work table, master snapshots, summaries and the run log."""

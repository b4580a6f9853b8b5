"""Jobs: read tables, run operators, write results and load records."""

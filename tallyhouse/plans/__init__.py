"""Jobs composed from the operators: daily loads, backfills, reruns, catch-up runs."""

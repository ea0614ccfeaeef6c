"""DataFrame -> DataFrame operators of the load: staging, validity, merges, checks, reports."""

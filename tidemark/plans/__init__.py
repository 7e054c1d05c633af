"""End-to-end pipelines built from the operators: planning, loading, backfills and captures."""

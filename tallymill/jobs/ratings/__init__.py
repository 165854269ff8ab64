"""Movie rating jobs: incremental loads and merges, per-movie summaries and rating models."""

"""Movie and genre jobs: counts, rankings, trends and catalog maintenance."""

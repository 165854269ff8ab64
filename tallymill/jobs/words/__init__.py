"""Text jobs: word counts, word statistics, search indexes and topic modelling."""

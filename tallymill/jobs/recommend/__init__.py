"""Collaborative filtering: movie and user similarity, frequent itemsets, and recommendations."""

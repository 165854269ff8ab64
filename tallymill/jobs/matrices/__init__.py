"""Sparse and dense matrix jobs: products, element-wise arithmetic and singular values."""

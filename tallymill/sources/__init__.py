"""Data sources: text files, tables of raw input lines, and stored records."""

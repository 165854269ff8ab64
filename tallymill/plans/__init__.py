"""Plan execution utilities: lineage truncation, partition sizing and concurrent actions."""

"""Products and the labels of their codes: joins, audits, prices and price history."""

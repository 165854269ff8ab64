"""Employee records: top salaries, department statistics and rankings."""

"""Column expressions shared by the operators: money, time, positions, JSON and statuses."""

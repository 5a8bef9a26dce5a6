"""Column expressions shared by the operators: statistical tails, calendar, bins, text."""

"""Column expressions shared by the operators: time, distance, ratios and display text."""

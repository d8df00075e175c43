"""Column expressions shared by the operators: parsing, distances and time zones."""

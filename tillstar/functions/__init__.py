"""Column expressions shared by the operators (text, calendar, measures)."""

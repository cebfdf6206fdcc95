"""Column expressions shared by the operators: numbers, keys, dates, SIC codes, concept names, text."""

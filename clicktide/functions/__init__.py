"""Column expressions shared by the analyses: parsing, window arithmetic, report text."""

"""Column expressions shared by the plans (labels, flags, categories, dates)."""

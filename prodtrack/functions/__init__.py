"""Column expressions shared by every report: cell cleaning, measures, labels."""

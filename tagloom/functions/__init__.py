"""Column expressions and NumPy/Arrow helpers that run on executors."""

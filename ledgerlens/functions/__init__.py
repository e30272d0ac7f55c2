"""Column expressions shared by the jobs: text cleaning, dates, numbers."""

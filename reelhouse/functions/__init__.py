"""Column expressions shared by the jobs: id formatting, text cleaning,
money, dates and rating validation.  All are native Spark expressions."""

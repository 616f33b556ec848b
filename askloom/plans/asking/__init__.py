"""Answer natural-language questions with generated SQL."""

"""Quality checks on logged and stored data: SQL, reported numbers, spelling and placeholders."""

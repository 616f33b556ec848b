"""End-to-end jobs, one for each of the service's connection modes."""

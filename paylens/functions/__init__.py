"""Column expressions: local time, money scaling and labels."""

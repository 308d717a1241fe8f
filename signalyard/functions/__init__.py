"""Column expressions for hashing signal names and parsing strings as numbers and times."""

"""Column expressions: text keys, points and distances, payload fields, time, casts."""

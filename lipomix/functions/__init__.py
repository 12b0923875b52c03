"""Column expressions: text cleaning, JSON payloads, seeded sampling, recipes and predictions."""

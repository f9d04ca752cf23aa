"""Column expressions: text cleaning, transcript mining rules and value coercion."""

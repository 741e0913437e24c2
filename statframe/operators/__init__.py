"""DataFrame operators: each takes a DataFrame (and column roles) and returns a DataFrame."""

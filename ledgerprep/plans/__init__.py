"""Jobs built from the functions, operators and sources: each reads tables and returns a DataFrame."""

"""DataFrame operators.  Each takes and returns DataFrames and handles the whole fleet."""

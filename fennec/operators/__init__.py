"""DataFrame operators: each takes and returns DataFrames (or small fitted values)."""

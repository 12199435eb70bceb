"""Table-level operators of each layer; every one takes and returns DataFrames."""

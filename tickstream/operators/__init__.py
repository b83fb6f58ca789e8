"""DataFrame operators of the monitor; each takes and returns DataFrames and does no I/O."""

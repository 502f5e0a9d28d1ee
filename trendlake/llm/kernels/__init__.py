"""Array routines that the operators run inside tasks, each on a bounded share of the data."""

"""Domain-agnostic DataFrame operators for keys, sequences, graphs, referential integrity and data profiling."""

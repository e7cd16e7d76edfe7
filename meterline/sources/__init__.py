"""I/O utilities: tables with declared schemas, CSV files, atomic commits and shared scratch space."""

"""Schema definitions, readers and writers for the warehouse's input and output files."""

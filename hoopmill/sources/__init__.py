"""Table definitions, input file readers and the warehouse that jobs write to."""

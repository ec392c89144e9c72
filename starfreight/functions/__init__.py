"""Column-level functions: parsing of exported text and calendar labels."""

"""Jobs over a folder of landing tables, composed from the operators."""

"""Reading raw tables and extracts, and versioned storage of derived tables."""

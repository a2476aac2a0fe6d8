"""Table readers, delivered-line parsing, versioned tables and result writers."""

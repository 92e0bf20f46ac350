"""Reports on which schools adopt the listed books, and related analyses."""

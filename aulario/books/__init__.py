"""Analysis of adopted books: metadata, publishers, prices and book lists."""

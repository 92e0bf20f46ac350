"""Adoptions table maintenance: corrections, pruning, quality checks, reissues and compaction."""

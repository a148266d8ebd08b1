"""Word counts, indexes and statistics of a text corpus."""

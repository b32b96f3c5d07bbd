"""Text operations for training corpora: deduplication, filtering, extraction and mixing."""

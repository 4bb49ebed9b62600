"""Building training corpora for language models: scoring, filtering, deduplication and mixing."""

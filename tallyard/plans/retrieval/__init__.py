"""Jobs that process the `documents` and `embeddings` tables."""

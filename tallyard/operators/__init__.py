"""DataFrame operations that Spark lacks, and skew-resistant versions of those that process a hot key in one task."""

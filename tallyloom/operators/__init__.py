"""DataFrame operators that Spark lacks, or whose naive form processes a whole group in one task."""

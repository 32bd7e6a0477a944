"""Feature engineering jobs: building and maintaining the feature table, and calendar views of sparse sales."""

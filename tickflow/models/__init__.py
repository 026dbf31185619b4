"""Price direction models trained by Spark jobs."""

"""The warehouse table catalog and the jobs that build and publish its tables."""

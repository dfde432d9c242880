"""Input feed readers and storage for the tables managed by the jobs."""

"""Features, training, persistence and versioning for the late-arrival model."""

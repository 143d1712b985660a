"""Multi-step jobs that read and write the trip store."""

"""Multi-step jobs: loading, publication and the daily refresh."""

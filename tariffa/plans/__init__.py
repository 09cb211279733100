"""Multi-step jobs: run, write, refresh and export."""

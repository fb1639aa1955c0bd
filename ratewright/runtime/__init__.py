"""Runtime utilities for all jobs: size thresholds, shared storage, concurrency and helpers."""

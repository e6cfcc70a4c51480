"""Runtime utilities for all jobs: file system access, shared scratch storage and running Python on executors."""

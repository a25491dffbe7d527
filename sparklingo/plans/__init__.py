"""End-to-end jobs that combine operators with persisted state so that reruns can resume."""

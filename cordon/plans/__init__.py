"""Stateful, idempotent batch jobs. Each can be rerun, even after an interruption, without data loss or duplicates."""

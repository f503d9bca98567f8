"""Fixtures shared by all tests."""

from tests.fixtures import any_dir, data_dir, empty_dir, odd_dir, spark

__all__ = ["any_dir", "data_dir", "empty_dir", "odd_dir", "spark"]

"""Fixtures for the library tests (defined in helpers.py)."""

import helpers

spark = helpers.spark
small_dir = helpers.small_dir
odd_dir = helpers.odd_dir

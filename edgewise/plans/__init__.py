"""Utilities for skew-resistant, restartable query plans: scratch tables, salting and ordering."""

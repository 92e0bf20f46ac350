"""Spark analytics for textbook adoptions, school registries and religious-instruction enrolment."""

__version__ = "0.1.0"

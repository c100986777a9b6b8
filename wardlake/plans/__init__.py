"""Admissions business logic, as DataFrame transformations that do not write to tables."""

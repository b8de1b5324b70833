"""Reusable DataFrame transformations shared by the plans, reports and models."""

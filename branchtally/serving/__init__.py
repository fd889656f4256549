"""Serving layer for analysts: metric definitions, views over the mart, and reports."""

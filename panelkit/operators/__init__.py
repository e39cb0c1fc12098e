"""Reusable DataFrame -> DataFrame operators; they know nothing of the dashboard's subject."""

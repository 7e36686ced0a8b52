"""Exploratory risk reports over the current transaction feed."""

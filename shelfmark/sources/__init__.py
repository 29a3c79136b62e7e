"""Readers for tables and deliveries, and storage for job results."""

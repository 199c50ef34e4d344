"""Readers for masters, ERP history, intake tables and document files."""

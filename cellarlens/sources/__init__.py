"""Readers of landed exports, pages and files, and table writers."""

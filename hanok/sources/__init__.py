"""Readers: landed tables, JSON and XML feed pages, message topics, published predictions."""

"""Readers that turn landed bytes, file trees, archives, workbooks, pages and fetched payloads into rows."""

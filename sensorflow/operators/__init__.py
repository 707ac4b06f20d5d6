"""Batch operators over readings and text lines."""

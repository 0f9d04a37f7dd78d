"""Declared input schemas, table readers, and the envelope archive sink and decoder."""

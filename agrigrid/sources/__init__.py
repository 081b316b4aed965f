"""Readers, writers and the shared output workspace."""

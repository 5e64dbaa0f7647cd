"""Readers and writers. Every known input has a declared schema; inference is opt-in."""

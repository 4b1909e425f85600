"""Readers for the raw campaign export, the rate sheet and crawler updates."""

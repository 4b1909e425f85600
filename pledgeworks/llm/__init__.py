"""Operators that turn web text, chats and vectors into training data."""

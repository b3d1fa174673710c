"""Operators that turn a crawled text corpus into training data, and the queries that apply them to whole tables."""

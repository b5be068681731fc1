"""Streaming queries that update tables as files arrive. Late data is never dropped."""

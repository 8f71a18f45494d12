"""Streaming: the daily series kept current as export files land."""

__all__ = []

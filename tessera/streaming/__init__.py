"""Structured Streaming: sources, stream-safe transforms, sinks and jobs.

Every transform here works on streaming and batch DataFrames alike, so the
same expression can be checked against a batch computation of the same input.
"""

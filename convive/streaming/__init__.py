"""Structured Streaming jobs: the review delivery stream and the request stream."""
from convive.streaming.requests import RequestStreamTables, run_request_stream

__all__ = [ "RequestStreamTables", "run_request_stream",
           ]

"""Typed table loads, landed payload and feed decoders, and table writers."""

"""Structured Streaming jobs. Each starts and returns its queries; `runtime.await_queries` monitors them."""

"""The jobs on Structured Streaming: sources, per-key state and runners."""

"""Structured Streaming consumers of the two feeds. All of them resume from a checkpoint."""

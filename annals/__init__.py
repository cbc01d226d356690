"""Cumulative snapshot tables and Type 2 slowly changing dimensions on Apache Spark."""

from annals.specs import CumulativeSpec, FeedSpec, ScdSpec, TierSpec

__all__ = ["CumulativeSpec", "FeedSpec", "ScdSpec", "TierSpec"]

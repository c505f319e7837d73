"""Composed jobs: chained rule cleaning, CTR before and after, reports and sinks."""

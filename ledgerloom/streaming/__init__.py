"""Streaming jobs that update tables incrementally as input files arrive.

None of them sets a watermark, because accounting data must be accepted however late it arrives.
Low-cardinality aggregates use Spark's state store. State that grows with business volume is stored in
the published tables instead, and each micro-batch accesses only the partitions it needs.
"""

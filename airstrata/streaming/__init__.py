"""Incremental processing with Structured Streaming.

Bronze is an append-only file sink. Everything that depends on "the newest version"
keeps its state in tables rather than in a watermark-bounded state store: backfills of
any age must still be merged, and a streaming dropDuplicates would keep the first
version, not the newest. Each micro-batch upserts the newest-version store and
recomputes day-level rollups only for the days it touched; all of it is idempotent, so
a micro-batch replayed after a failure changes nothing.
"""

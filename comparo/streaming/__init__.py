"""Structured Streaming jobs: listing ingest as upload files arrive, and
district benchmarks kept current as registry files arrive."""

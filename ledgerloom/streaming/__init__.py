"""Structured Streaming jobs: the request feed over arriving inbox listings and
document merges over arriving Extended JSON exports, each restartable from
its checkpoint."""

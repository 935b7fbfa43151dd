"""Dataset jobs and dashboard queries; each takes (spark, source_dir)."""

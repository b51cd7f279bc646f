"""End-to-end jobs over a folder of catalog tables; each job is a function of (spark, root)."""

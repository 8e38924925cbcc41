"""Column expressions and small value types shared by batch and streaming jobs."""

"""End-to-end pipelines that compose operators and models and write their results."""

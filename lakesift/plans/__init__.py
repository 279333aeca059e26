"""Multi-step jobs: smoke and regression suites, the quality gate and raw/bronze/silver runs."""

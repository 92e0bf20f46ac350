"""Multi-step pipelines that load source files into a warehouse."""

"""The jobs: load, models, reports, checks, history, repricing, refresh and text ingest."""

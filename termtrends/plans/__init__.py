"""End-to-end jobs over a folder of warehouse tables."""

"""Input sources: warehouse tables, compiled-project manifests, rule files and the Spark catalog."""

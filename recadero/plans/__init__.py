"""Load plans: the batch jobs that build, store, publish and export warehouse tables."""

"""Plans: lake storage, the jobs that write it, and ready-to-run jobs."""

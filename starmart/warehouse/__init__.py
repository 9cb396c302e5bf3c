"""The stored star schema and the jobs that load, refresh and publish it."""

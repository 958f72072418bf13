"""Incremental updates of replicas, facts and aggregates from the CDC feed, and feed audits."""

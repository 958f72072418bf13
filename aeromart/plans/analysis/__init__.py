"""Analyses beyond the standard reports: estimates, the route network and delay models."""
